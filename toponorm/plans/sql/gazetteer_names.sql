-- One record per municipality object of every usable payload (HTTP 200, a whole JSON array).
WITH usable AS (
  SELECT fetch_id, payload::JSON AS body FROM municipality_payloads
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
elements AS (
  SELECT fetch_id, pos, json_extract(body, '$[' || pos || ']') AS element
  FROM (SELECT fetch_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM usable) AS positions)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos,
       TRY_CAST(json_extract(element, '$.id') AS BIGINT) AS municipio_id,
       CASE WHEN json_type(element, '$.nome') = 'VARCHAR' THEN json_extract_string(element, '$.nome') END AS nome,
       CASE WHEN json_type(element, '$.microrregiao.mesorregiao.UF.sigla') = 'VARCHAR'
            THEN json_extract_string(element, '$.microrregiao.mesorregiao.UF.sigla') END AS uf
FROM elements
WHERE json_type(element) = 'OBJECT'
