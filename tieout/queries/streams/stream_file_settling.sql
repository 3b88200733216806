WITH compared AS (
    SELECT
        *,
        lag(seen_at) OVER in_order IS NOT NULL AND (
            size_bytes IS DISTINCT FROM lag(size_bytes) OVER in_order
            OR modified_at IS DISTINCT FROM lag(modified_at) OVER in_order
        ) AS changed
    FROM (SELECT DISTINCT * FROM file_stats)
    WINDOW in_order AS (PARTITION BY file_id ORDER BY seen_at)
)
SELECT
    file_id,
    count(*) AS looks,
    count(*) FILTER (changed) AS state_changes,
    max(seen_at) AS last_seen_at,
    last(size_bytes ORDER BY seen_at) AS last_size_bytes,
    coalesce(max(seen_at) FILTER (changed), min(seen_at)) AS stable_since,
    CASE WHEN last(size_bytes IS NULL OR modified_at IS NULL ORDER BY seen_at) THEN 'gone'
         WHEN epoch_us(last_seen_at) - epoch_us(stable_since) >= 600000000 THEN 'settled'
         ELSE 'unsettled' END AS file_state
FROM compared
GROUP BY file_id
