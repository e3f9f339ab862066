-- Listing rows whose city value is farther than 0.5 from every stored city key.
WITH keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'cidade' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
matches AS (
  SELECT texts.text, keys.key, list_distance(texts.e, keys.e) AS distance FROM texts, keys
  QUALIFY row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, keys.e), 9), keys.key) = 1)
SELECT l.row_id, l.cidade, m.key, m.distance
FROM property_listings AS l JOIN matches AS m ON l.cidade = m.text
WHERE m.distance > 0.5
