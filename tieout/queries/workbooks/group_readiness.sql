SELECT
    delivery_id, group_name,
    CASE WHEN bool_and(present) THEN 'ready' WHEN bool_or(present) THEN 'partial' ELSE 'no_data' END
        AS readiness,
    coalesce(string_agg(folder, ',' ORDER BY group_pos, folder) FILTER (present), '')
        AS present_folders,
    coalesce(string_agg(folder, ',' ORDER BY group_pos, folder) FILTER (NOT present), '')
        AS missing_folders
FROM folder_presence
GROUP BY delivery_id, group_name
