-- Fetched pages that cannot be trusted as complete.
SELECT DISTINCT url, fetched_at, http_status, reason
FROM (SELECT url, fetched_at, http_status,
             CASE WHEN http_status <> 200 THEN 'http_status'
                  WHEN html IS NULL OR NOT regexp_matches(html, '[^\t\n\x0b\f\r\x1c-\x1f \x{85}\p{Z}]') THEN 'empty'
                  WHEN NOT ends_with(lower(regexp_replace(html, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\p{Z}]+$', '')), '</html>')
                       THEN 'truncated' END AS reason
      FROM neighborhood_pages) AS judged
WHERE reason IS NOT NULL
