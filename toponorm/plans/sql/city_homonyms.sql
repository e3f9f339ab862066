-- Folded keys shared by several official names, and the name the dictionary keeps.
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
SELECT key, list_sort(list(DISTINCT nome)) AS names, CAST(count(DISTINCT nome) AS INTEGER) AS n_names,
       count(*) AS n_records, arg_max(nome, (fetch_id, pos)) AS kept
FROM records GROUP BY key HAVING count(DISTINCT nome) >= 2
