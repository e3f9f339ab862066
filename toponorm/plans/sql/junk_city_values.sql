-- City values holding no letter at all.
SELECT cidade,
       CASE WHEN cidade = '' THEN 'empty'
            WHEN regexp_matches(cidade, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\p{Z}]+$') THEN 'blank'
            ELSE 'symbols' END AS kind,
       count(*) AS n_rows
FROM property_listings
WHERE cidade IS NOT NULL AND NOT regexp_matches(cidade, '\p{L}')
GROUP BY cidade
