-- Cleaned listings per city after exact dictionary lookup with fallback.
-- The folded key (lowercase, NFKD, non-ASCII deleted) is written with strip_accents and a
-- non-ASCII deletion, which fold alike for accented Latin letters and typographic quotes.
WITH usable AS (
  SELECT fetch_id, payload::JSON AS body FROM municipality_payloads
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
elements AS (
  SELECT fetch_id, pos, json_extract(body, '$[' || pos || ']') AS element
  FROM (SELECT fetch_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM usable) AS positions),
records AS (
  SELECT fetch_id, CAST(pos AS INTEGER) AS pos, json_extract_string(element, '$.nome') AS nome,
         regexp_replace(strip_accents(lower(json_extract_string(element, '$.nome'))), '[^\x00-\x7F]', '', 'g') AS key
  FROM elements
  WHERE json_type(element) = 'OBJECT' AND json_type(element, '$.nome') = 'VARCHAR'),
dictionary AS (
  SELECT key, arg_max(nome, (fetch_id, pos)) AS value, min({'fetch_id': fetch_id, 'pos': pos}) AS first_record
  FROM records GROUP BY key)
, kept AS (
  SELECT regexp_replace(lower(cidade), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\p{Z}]+$', '') AS lookup
  FROM property_listings
  WHERE coalesce(id NOT IN (0, 1, 14, 15), true)
    AND NOT (id IS NULL AND id_modalidade IS NULL AND status IS NULL AND cidade IS NULL AND bairro IS NULL
             AND titulo IS NULL AND descricao IS NULL AND (preco IS NULL OR isnan(preco))
             AND (area_m2 IS NULL OR isnan(area_m2)) AND quartos IS NULL AND caracteristicas IS NULL
             AND endereco IS NULL AND codigo_externo IS NULL AND marcador_teste IS NULL AND observacao IS NULL
             AND updated_at IS NULL)
    AND cidade IS NOT NULL AND cidade <> '')
SELECT coalesce(d.value, k.lookup) AS city, d.key IS NOT NULL AS hit, count(*) AS n_rows
FROM kept AS k LEFT JOIN dictionary AS d ON k.lookup = d.key
GROUP BY ALL
