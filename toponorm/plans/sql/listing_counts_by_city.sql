-- Cleaned listings per matched stored city key and deal type.
WITH keys AS (SELECT key, any_value(embedding)::DOUBLE[] AS e FROM key_vectors
              WHERE kind = 'cidade' AND encoder_id = 'enc_v2' GROUP BY key),
texts AS (SELECT text, any_value(embedding)::DOUBLE[] AS e FROM text_vectors
          WHERE encoder_id = 'enc_v2' GROUP BY text),
matches AS (
  SELECT texts.text, keys.key FROM texts, keys
  QUALIFY row_number() OVER (PARTITION BY texts.text ORDER BY round(list_distance(texts.e, keys.e), 9), keys.key) = 1),
kept AS (
  SELECT * FROM property_listings
  WHERE coalesce(id NOT IN (0, 1, 14, 15), true)
    AND NOT (id IS NULL AND id_modalidade IS NULL AND status IS NULL AND cidade IS NULL AND bairro IS NULL
             AND titulo IS NULL AND descricao IS NULL AND (preco IS NULL OR isnan(preco))
             AND (area_m2 IS NULL OR isnan(area_m2)) AND quartos IS NULL AND caracteristicas IS NULL
             AND endereco IS NULL AND codigo_externo IS NULL AND marcador_teste IS NULL AND observacao IS NULL
             AND updated_at IS NULL)
    AND cidade IS NOT NULL AND cidade <> '')
SELECT m.key AS city,
       CASE k.id_modalidade WHEN 1 THEN 'Venda' WHEN 2 THEN 'Aluguel' WHEN 3 THEN 'Temporada'
            ELSE CAST(k.id_modalidade AS VARCHAR) END AS modalidade,
       count(*) AS n_rows, count(DISTINCT k.id) AS n_ids
FROM kept AS k LEFT JOIN matches AS m ON k.cidade = m.text
GROUP BY ALL
