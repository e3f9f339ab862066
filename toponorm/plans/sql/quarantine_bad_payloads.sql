-- Payloads that cannot feed the dictionary.
SELECT fetch_id, uf, http_status,
       CASE WHEN http_status <> 200 THEN 'http_status' ELSE 'not_json_array' END AS reason
FROM municipality_payloads
WHERE http_status <> 200 OR payload IS NULL OR NOT json_valid(payload) OR json_type(payload::JSON) <> 'ARRAY'
