-- Listing versions exported after a version of the same id with a later change time.
SELECT row_id, id, updated_at, max_earlier
FROM (SELECT row_id, id, updated_at,
             max(updated_at) OVER (PARTITION BY id ORDER BY row_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
      FROM property_listings WHERE id IS NOT NULL AND updated_at IS NOT NULL) AS running
WHERE max_earlier > updated_at
