SELECT
    file_id, kind, delivery_id, folder, file_name, modified_at,
    octet_length(file_bytes) AS size_bytes,
    row_number() OVER (
        PARTITION BY delivery_id, folder, kind ORDER BY modified_at DESC, file_name, file_id
    )::INT AS recency,
    kind <> 'Base' OR recency = 1 AS to_read
FROM workbooks
SEMI JOIN org_groups USING (folder)
JOIN (VALUES ('Base'), ('BP'), ('PY'), ('ZY')) kinds (kind) ON contains(file_name, kind)
WHERE ends_with(file_name, '.xlsx') AND NOT regexp_matches(file_name, '^(~[$]|[.])')
