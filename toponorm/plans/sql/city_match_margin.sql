-- Per distinct stored text: nearest and second-nearest stored city key and their distance gap.
WITH keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'cidade' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
ranked AS (
  SELECT texts.text, keys.key, list_distance(texts.e, keys.e) AS distance,
         row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, keys.e), 9), keys.key) AS rank
  FROM texts, keys)
SELECT f.text, f.key, f.distance, s.key AS runner_up, s.distance AS runner_up_distance,
       s.distance - f.distance AS margin
FROM ranked AS f LEFT JOIN ranked AS s ON f.text = s.text AND s.rank = 2
WHERE f.rank = 1
