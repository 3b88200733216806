WITH listed AS (
    SELECT
        file_id,
        bool_or(kind = 'Base' AND to_read) AS is_master,
        bool_or(kind <> 'Base') AS is_links
    FROM extract_manifest
    GROUP BY file_id
)
SELECT
    file_id, delivery_id, folder, file_name,
    CASE WHEN file_name = 'Exception.xlsx' THEN 'exceptions'
         WHEN is_master THEN 'master'
         WHEN is_links THEN 'links'
         WHEN NOT is_links THEN 'superseded'
         ELSE 'ignored' END AS decision,
    if(decision IN ('superseded', 'ignored'), NULL, octet_length(file_bytes)) AS size_bytes,
    if(decision IN ('superseded', 'ignored'), NULL, sha256(file_bytes)) AS sha256
FROM workbooks
LEFT JOIN listed USING (file_id)
