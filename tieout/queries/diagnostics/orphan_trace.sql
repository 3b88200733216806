WITH orphans AS (
    SELECT
        folder, customer,
        row_number() OVER (PARTITION BY folder ORDER BY row_ord) AS orphan_no,
        count(*) OVER (PARTITION BY folder) AS folder_orphans
    FROM partner_checks
    JOIN master_survivorship USING (folder, customer)
    WHERE bp = '' AND py = '' AND zy = ''
),
roles AS (SELECT DISTINCT folder, link_role, true AS has_links FROM distinct_links),
owned AS (SELECT folder, link_role, customer, count(*) AS n FROM distinct_links GROUP BY ALL),
used AS (
    SELECT folder, link_role, partner AS customer, count(*) AS n FROM distinct_links GROUP BY ALL
)
SELECT
    folder, customer, link_role,
    CASE WHEN has_links THEN coalesce(owned.n, 0) END AS as_owner,
    CASE WHEN has_links THEN coalesce(used.n, 0) END AS as_partner,
    orphan_no, folder_orphans, orphan_no <= 20 AS in_log
FROM (SELECT *, unnest(['BP', 'PY', 'ZY']) AS link_role FROM orphans)
LEFT JOIN roles USING (folder, link_role)
LEFT JOIN owned USING (folder, link_role, customer)
LEFT JOIN used USING (folder, link_role, customer)
