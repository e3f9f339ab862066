-- Rows per raw (deal code, status code) pair with their labels.
SELECT id_modalidade, status,
       CASE id_modalidade WHEN 1 THEN 'Venda' WHEN 2 THEN 'Aluguel' WHEN 3 THEN 'Temporada' END AS modalidade,
       CASE status WHEN 1 THEN 'Ativo' WHEN 2 THEN 'Inativo' END AS status_label,
       coalesce(id_modalidade IN (1, 2, 3) AND status IN (1, 2), false) AS labelled,
       count(*) AS n_rows
FROM property_listings
GROUP BY id_modalidade, status
