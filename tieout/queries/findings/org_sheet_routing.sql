WITH found AS (
    SELECT c.*, effective_so
    FROM partner_checks c
    JOIN exception_filter USING (folder, customer)
    WHERE verdict <> 'clean'
)
SELECT folder AS sheet_folder, folder, customer, bp, py, zy, verdict, false AS by_fallback
FROM found
UNION ALL
SELECT g.folder, f.folder, customer, bp, py, zy, verdict, true
FROM org_groups g
JOIN found f ON f.group_name = g.group_name AND f.effective_so = g.folder
WHERE g.folder NOT IN (SELECT folder FROM found)
