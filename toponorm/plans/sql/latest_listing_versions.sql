-- The current version of each listing id.
SELECT id, row_id, updated_at, status, preco, cidade, bairro, n_versions
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_versions,
             row_number() OVER (PARTITION BY id ORDER BY updated_at IS NULL, updated_at DESC, row_id DESC) AS pick
      FROM property_listings WHERE id IS NOT NULL) AS versions
WHERE pick = 1
