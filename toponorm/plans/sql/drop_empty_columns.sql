-- Whether each listing column holds any value once excluded ids and all-empty rows are gone.
WITH remaining AS (
  SELECT * FROM property_listings
  WHERE coalesce(id NOT IN (0, 1, 14, 15), true)
    AND NOT (id IS NULL AND id_modalidade IS NULL AND status IS NULL AND cidade IS NULL AND bairro IS NULL
             AND titulo IS NULL AND descricao IS NULL AND (preco IS NULL OR isnan(preco))
             AND (area_m2 IS NULL OR isnan(area_m2)) AND quartos IS NULL AND caracteristicas IS NULL
             AND endereco IS NULL AND codigo_externo IS NULL AND marcador_teste IS NULL AND observacao IS NULL
             AND updated_at IS NULL))
SELECT 'id' AS column_name, count(id) > 0 AS kept FROM remaining
UNION ALL SELECT 'id_modalidade', count(id_modalidade) > 0 FROM remaining
UNION ALL SELECT 'status', count(status) > 0 FROM remaining
UNION ALL SELECT 'cidade', count(cidade) > 0 FROM remaining
UNION ALL SELECT 'bairro', count(bairro) > 0 FROM remaining
UNION ALL SELECT 'titulo', count(titulo) > 0 FROM remaining
UNION ALL SELECT 'descricao', count(descricao) > 0 FROM remaining
UNION ALL SELECT 'preco', count(CASE WHEN NOT isnan(preco) THEN 1 END) > 0 FROM remaining
UNION ALL SELECT 'area_m2', count(CASE WHEN NOT isnan(area_m2) THEN 1 END) > 0 FROM remaining
UNION ALL SELECT 'quartos', count(quartos) > 0 FROM remaining
UNION ALL SELECT 'caracteristicas', count(caracteristicas) > 0 FROM remaining
UNION ALL SELECT 'endereco', count(endereco) > 0 FROM remaining
UNION ALL SELECT 'codigo_externo', count(codigo_externo) > 0 FROM remaining
UNION ALL SELECT 'marcador_teste', count(marcador_teste) > 0 FROM remaining
UNION ALL SELECT 'observacao', count(observacao) > 0 FROM remaining
UNION ALL SELECT 'updated_at', count(updated_at) > 0 FROM remaining
