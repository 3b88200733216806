WITH kept AS (
    SELECT sheet_id FROM master_sheet_conform
    UNION ALL SELECT sheet_id FROM link_sheet_conform
    UNION ALL SELECT sheet_id FROM exception_sheet_conform
),
counted AS (
    SELECT
        sheet_id, folder, kind, sheet_status,
        (SELECT count(*) FROM sheet_rows WHERE sheet_id = s.sheet_id) AS rows_read,
        (SELECT count(*) FROM kept WHERE sheet_id = s.sheet_id) AS rows_kept
    FROM sheet_fields s
)
SELECT *, rows_read - rows_kept AS rows_dropped
FROM counted
