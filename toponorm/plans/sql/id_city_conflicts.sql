-- Listing ids whose rows hold at least two distinct city values (null counts as a value).
SELECT id, n_rows, n_values, values
FROM (SELECT id, count(*) AS n_rows,
             count(DISTINCT cidade) + max(CASE WHEN cidade IS NULL THEN 1 ELSE 0 END) AS n_values,
             coalesce(list_sort(list(DISTINCT cidade) FILTER (WHERE cidade IS NOT NULL)), []) AS values
      FROM property_listings WHERE id IS NOT NULL GROUP BY id) AS per_id
WHERE n_values >= 2
