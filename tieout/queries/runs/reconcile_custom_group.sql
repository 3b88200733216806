WITH org_groups AS (
    SELECT
        folder,
        'custom_' || string_agg(folder, '_' ORDER BY group_pos) OVER () AS group_name,
        group_pos
    FROM (VALUES ('3804', 1), ('3806', 2), ('3801', 3), ('3802', 4)) requested (folder, group_pos)
    SEMI JOIN master_rows USING (folder)
)
SELECT * FROM ({reconcile_pairs})
