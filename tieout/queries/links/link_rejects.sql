SELECT folder, link_role, count(*) AS rows_read, count(*) FILTER (NOT is_valid) AS rows_dropped
FROM keyed_links
GROUP BY ALL
