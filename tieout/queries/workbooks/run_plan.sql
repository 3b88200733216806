WITH chosen (delivery_id, request_no, job_name, folder, place) AS (
    SELECT delivery_id, 1, group_name, folder, group_pos FROM folder_presence
    UNION ALL
    SELECT delivery_id, 2, group_name, folder, group_pos FROM folder_presence
    WHERE coalesce(group_name = (SELECT group_name FROM org_groups WHERE folder = '3802'), true)
    UNION ALL
    SELECT delivery_id, 3, group_name, folder, group_pos FROM folder_presence
    WHERE group_name = '3805_3806'
    QUALIFY bool_or(present) OVER (PARTITION BY delivery_id)
    UNION ALL
    SELECT delivery_id, 4, folder, folder, 1 FROM folder_presence WHERE present
    UNION ALL
    SELECT delivery_id, 5, folder, folder, 1 FROM folder_presence
    WHERE present AND folder IN ('3805', '3801')
    UNION ALL
    SELECT
        delivery_id, 6,
        'custom_' || string_agg(folder, '_' ORDER BY place) OVER (PARTITION BY delivery_id),
        folder, place
    FROM folder_presence
    JOIN (VALUES ('3804', 1), ('3805', 2), ('3801', 3)) requested (folder, place) USING (folder)
    WHERE present
)
SELECT
    * EXCLUDE (place),
    row_number() OVER (PARTITION BY delivery_id, request_no, job_name ORDER BY place, folder)::INT
        AS job_pos
FROM chosen
