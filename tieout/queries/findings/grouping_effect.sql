WITH alone AS (
    WITH org_groups AS (SELECT folder, folder AS group_name, 1 AS group_pos FROM org_groups)
    SELECT * FROM ({partner_checks})
)
SELECT
    c.folder, c.customer, bp, py, zy,
    c.verdict AS verdict_grouped, alone.verdict AS verdict_alone, k.folder AS lookup_folder
FROM partner_checks c
JOIN alone USING (folder, customer, bp, py, zy)
LEFT JOIN group_lookup k ON k.group_name = c.group_name AND k.customer = bp
WHERE c.verdict <> alone.verdict
