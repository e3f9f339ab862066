-- Raw city and neighborhood values without a stored vector for the current encoder.
WITH vals AS (
  SELECT row_id, cidade AS text, true AS is_city FROM property_listings WHERE cidade IS NOT NULL AND cidade <> ''
  UNION ALL
  SELECT row_id, bairro, false FROM property_listings WHERE bairro IS NOT NULL AND bairro <> ''),
per_text AS (SELECT text, count(DISTINCT row_id) AS n_rows, bool_or(is_city) AS as_city FROM vals GROUP BY text)
SELECT text, n_rows, as_city FROM per_text
WHERE text NOT IN (SELECT text FROM text_vectors WHERE encoder_id = 'enc_v2')
