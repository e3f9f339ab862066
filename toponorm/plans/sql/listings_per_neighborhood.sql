-- Cleaned listings per matched (stored city key, stored neighborhood key).
WITH city_keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
                   WHERE kind = 'cidade' AND encoder_id = 'enc_v2' GROUP BY key),
hood_keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'bairro' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
city_matches AS (
  SELECT texts.text, city_keys.key FROM texts, city_keys
  QUALIFY row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, city_keys.e), 9), city_keys.key) = 1),
hood_matches AS (
  SELECT texts.text, hood_keys.key FROM texts, hood_keys
  QUALIFY row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, hood_keys.e), 9), hood_keys.key) = 1),
kept AS (
  SELECT * FROM property_listings
  WHERE coalesce(id NOT IN (0, 1, 14, 15), true)
    AND NOT (id IS NULL AND id_modalidade IS NULL AND status IS NULL AND cidade IS NULL AND bairro IS NULL
             AND titulo IS NULL AND descricao IS NULL AND (preco IS NULL OR isnan(preco))
             AND (area_m2 IS NULL OR isnan(area_m2)) AND quartos IS NULL AND caracteristicas IS NULL
             AND endereco IS NULL AND codigo_externo IS NULL AND marcador_teste IS NULL AND observacao IS NULL
             AND updated_at IS NULL)
    AND cidade IS NOT NULL AND cidade <> '')
SELECT c.key AS city, h.key AS neighborhood, count(*) AS n_rows, count(DISTINCT k.id) AS n_ids
FROM kept AS k
LEFT JOIN city_matches AS c ON k.cidade = c.text
LEFT JOIN hood_matches AS h ON k.bairro = h.text AND k.bairro <> ''
GROUP BY ALL
