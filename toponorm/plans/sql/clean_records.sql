-- Listings ready for matching: test ids, all-empty rows and rows without a city removed,
-- '' turned into null, deal and status codes decoded.
SELECT row_id, id,
       CASE id_modalidade WHEN 1 THEN 'Venda' WHEN 2 THEN 'Aluguel' WHEN 3 THEN 'Temporada'
            ELSE CAST(id_modalidade AS VARCHAR) END AS id_modalidade,
       CASE status WHEN 1 THEN 'Ativo' WHEN 2 THEN 'Inativo' ELSE CAST(status AS VARCHAR) END AS status,
       cidade,
       NULLIF(bairro, '') AS bairro
FROM property_listings
WHERE coalesce(id NOT IN (0, 1, 14, 15), true)
  AND NOT (id IS NULL AND id_modalidade IS NULL AND status IS NULL AND cidade IS NULL AND bairro IS NULL
           AND titulo IS NULL AND descricao IS NULL AND (preco IS NULL OR isnan(preco))
           AND (area_m2 IS NULL OR isnan(area_m2)) AND quartos IS NULL AND caracteristicas IS NULL
           AND endereco IS NULL AND codigo_externo IS NULL AND marcador_teste IS NULL AND observacao IS NULL
           AND updated_at IS NULL)
  AND cidade IS NOT NULL AND cidade <> ''
