SELECT
    folder, link_role, file_name, modified_at,
    count(*) AS rows_read,
    count(*) FILTER (NOT is_valid) AS rows_rejected,
    count(DISTINCT (customer, partner)) FILTER (is_valid AND file_no = 1) AS links_added,
    count(DISTINCT (customer, partner)) FILTER (is_valid AND file_no > 1) AS links_known
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY folder, link_role, customer, partner ORDER BY modified_at, file_name
    ) AS file_no
    FROM keyed_links
)
GROUP BY ALL
