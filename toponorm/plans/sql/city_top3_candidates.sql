-- The three nearest stored city keys of every distinct stored text.
WITH keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'cidade' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
ranked AS (
  SELECT texts.text, keys.key, list_distance(texts.e, keys.e) AS distance,
         row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, keys.e), 9), keys.key) AS rank
  FROM texts, keys)
SELECT text, CAST(rank AS INTEGER) AS rank, key, distance FROM ranked WHERE rank <= 3
