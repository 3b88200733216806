SELECT
    * EXCLUDE (recency, modified_at),
    min(modified_at) OVER same AS first_seen_at,
    max(modified_at) OVER same AS last_seen_at,
    recency > 1 AS is_deleted
FROM file_survivors
WINDOW same AS (PARTITION BY folder, customer)
QUALIFY recency = min(recency) OVER same
