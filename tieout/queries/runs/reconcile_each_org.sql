WITH org_groups AS (
    SELECT folder, folder AS group_name, 1 AS group_pos
    FROM org_groups
)
SELECT * FROM ({reconcile_pairs})
