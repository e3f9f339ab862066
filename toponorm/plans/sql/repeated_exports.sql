-- Groups of listing rows equal in every column but row_id.
SELECT min(row_id) AS first_row_id, count(*) AS n_rows, id
FROM property_listings
GROUP BY id, id_modalidade, status, cidade, bairro, titulo, descricao, preco, area_m2, quartos,
         caracteristicas, endereco, codigo_externo, marcador_teste, observacao, updated_at
HAVING count(*) >= 2
