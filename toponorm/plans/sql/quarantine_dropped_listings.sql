-- Every listing row the cleaning removes, with the first rule that removes it.
SELECT row_id, id, reason
FROM (
  SELECT row_id, id,
         CASE WHEN coalesce(id IN (0, 1, 14, 15), false) THEN 'excluded_id'
              WHEN id IS NULL AND id_modalidade IS NULL AND status IS NULL AND cidade IS NULL AND bairro IS NULL
                   AND titulo IS NULL AND descricao IS NULL AND (preco IS NULL OR isnan(preco))
                   AND (area_m2 IS NULL OR isnan(area_m2)) AND quartos IS NULL AND caracteristicas IS NULL
                   AND endereco IS NULL AND codigo_externo IS NULL AND marcador_teste IS NULL
                   AND observacao IS NULL AND updated_at IS NULL THEN 'empty_row'
              WHEN cidade IS NULL OR cidade = '' THEN 'no_city' END AS reason
  FROM property_listings) AS judged
WHERE reason IS NOT NULL
