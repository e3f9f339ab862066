-- Per matched stored city key: listing rows, distinct raw spellings, most common spelling.
WITH keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'cidade' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
matches AS (
  SELECT texts.text, keys.key FROM texts, keys
  QUALIFY row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, keys.e), 9), keys.key) = 1),
per_value AS (SELECT cidade, count(*) AS n FROM property_listings WHERE cidade IS NOT NULL GROUP BY cidade),
matched AS (SELECT m.key, v.cidade, v.n FROM per_value AS v JOIN matches AS m ON v.cidade = m.text)
SELECT key, sum(n) AS n_rows, count(*) AS n_spellings,
       arg_min(cidade, (-n, cidade)) AS top_spelling
FROM matched GROUP BY key
