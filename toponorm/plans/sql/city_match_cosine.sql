-- Every distinct stored text matched to the stored city key of highest cosine similarity;
-- a zero query vector has no similarity and gets null.
WITH keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'cidade' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
scored AS (
  SELECT texts.text, keys.key,
         list_dot_product(texts.e, keys.e)
           / (sqrt(list_dot_product(texts.e, texts.e)) * sqrt(list_dot_product(keys.e, keys.e))) AS similarity
  FROM texts, keys
  WHERE list_dot_product(texts.e, texts.e) > 0 AND list_dot_product(keys.e, keys.e) > 0
  QUALIFY row_number() OVER (PARTITION BY texts.text ORDER BY round(similarity, 9) DESC, keys.key) = 1)
SELECT texts.text, scored.key, scored.similarity
FROM texts LEFT JOIN scored ON texts.text = scored.text
