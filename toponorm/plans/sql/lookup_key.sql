-- Exact lookup form of each distinct city value: lowercase, trailing whitespace removed.
SELECT DISTINCT cidade AS value,
       regexp_replace(lower(cidade), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\p{Z}]+$', '') AS lookup
FROM property_listings
WHERE cidade IS NOT NULL
