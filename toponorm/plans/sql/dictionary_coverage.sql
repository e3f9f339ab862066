-- Listing city values that hit a dictionary key exactly, by row and by distinct value.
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
, judged AS (
  SELECT l.cidade, CASE WHEN d.key IS NOT NULL THEN 'hit' ELSE 'miss' END AS outcome
  FROM (SELECT cidade, regexp_replace(lower(cidade), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\p{Z}]+$', '') AS lookup
        FROM property_listings WHERE cidade IS NOT NULL) AS l
  LEFT JOIN dictionary AS d ON l.lookup = d.key)
SELECT o.outcome, count(j.cidade) AS n_rows, count(DISTINCT j.cidade) AS n_values
FROM (VALUES ('hit'), ('miss')) AS o(outcome) LEFT JOIN judged AS j ON j.outcome = o.outcome
GROUP BY o.outcome
