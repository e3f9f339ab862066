-- Each listing's nearest stored city key, written with each letter at the start or after a
-- non-letter upper-cased and the other letters lower-cased.
WITH keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'cidade' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
matches AS (
  SELECT texts.text, keys.key FROM texts, keys
  QUALIFY row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, keys.e), 9), keys.key) = 1)
SELECT l.row_id, l.cidade,
       CASE WHEN m.key IS NOT NULL THEN array_to_string(list_transform(range(1, length(m.key) + 1), lambda i:
            CASE WHEN i = 1 OR NOT regexp_matches(substr(m.key, i - 1, 1), '\p{L}') THEN upper(substr(m.key, i, 1))
                 ELSE lower(substr(m.key, i, 1)) END), '') END AS cidade_estimada
FROM property_listings AS l
LEFT JOIN matches AS m ON l.cidade = m.text AND l.cidade <> ''
