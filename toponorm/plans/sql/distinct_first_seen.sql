-- Distinct city values in order of first appearance.
SELECT cidade, first_row_id, n_rows, row_number() OVER (ORDER BY first_row_id) AS seq
FROM (SELECT cidade, min(row_id) AS first_row_id, count(*) AS n_rows
      FROM property_listings WHERE cidade IS NOT NULL GROUP BY cidade) AS firsts
