SELECT
    folder, link_role, customer, partner,
    count(*) AS occurrences, min(modified_at) AS first_seen_at, max(modified_at) AS last_seen_at
FROM keyed_links
WHERE is_valid
GROUP BY ALL
