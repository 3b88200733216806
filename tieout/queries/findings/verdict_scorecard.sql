WITH levelled AS (
    SELECT
        unnest(['district', 'folder', 'group', 'total']) AS summary_level,
        unnest([c.group_name, c.group_name, c.group_name, '']) AS group_name,
        unnest([c.folder, c.folder, '', '']) AS folder,
        unnest([(m.sdst).$code, '', '', '']) AS sdst,
        [c.folder, c.customer] AS account,
        verdict
    FROM partner_checks c
    JOIN master_survivorship m USING (folder, customer)
),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY summary_level, group_name, folder, sdst, verdict) AS n
    FROM levelled
)
SELECT
    summary_level, group_name, folder, sdst,
    count(DISTINCT account) AS customers,
    count(DISTINCT account) FILTER (verdict <> 'clean') AS flagged_customers,
    count(*) FILTER (verdict <> 'clean') AS findings,
    flagged_customers / customers AS flagged_share,
    coalesce(first(verdict ORDER BY n DESC, verdict) FILTER (verdict <> 'clean'), '') AS top_verdict
FROM weighed
GROUP BY summary_level, group_name, folder, sdst
