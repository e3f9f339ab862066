-- The latest fetch of every URL.
SELECT url, fetched_at, http_status, html, fetches
FROM (SELECT *, count(*) OVER (PARTITION BY url) AS fetches,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS pick
      FROM neighborhood_pages WHERE url IS NOT NULL) AS fetches
WHERE pick = 1
