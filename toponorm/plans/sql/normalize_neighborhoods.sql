-- Each listing's nearest stored neighborhood key, as published, across all cities.
WITH keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'bairro' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
matches AS (
  SELECT texts.text, keys.key FROM texts, keys
  QUALIFY row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, keys.e), 9), keys.key) = 1)
SELECT l.row_id, l.bairro, m.key AS bairro_estimado
FROM property_listings AS l
LEFT JOIN matches AS m ON l.bairro = m.text AND l.bairro <> ''
