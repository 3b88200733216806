WITH looks AS (
    SELECT
        file_id, delivery_id, folder, file_name, seen_at,
        CASE WHEN s.size_bytes IS NULL OR s.modified_at IS NULL THEN 'gone'
             ELSE concat_ws(
                 '_and_',
                 CASE WHEN s.size_bytes <> octet_length(file_bytes) THEN 'size' END,
                 CASE WHEN s.modified_at <> w.modified_at THEN 'time' END
             ) END AS difference
    FROM workbooks w
    JOIN (SELECT DISTINCT * FROM file_stats) s USING (file_id)
)
SELECT
    file_id, delivery_id, folder, file_name,
    min(seen_at) AS first_noticed_at,
    arg_min(difference, seen_at) AS difference,
    count(*) AS differing_looks
FROM looks
WHERE looks.difference <> ''
GROUP BY ALL
