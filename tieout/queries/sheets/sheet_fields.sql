-- Each sheet with a map from field to column number, and whether it can be used.
WITH mapped AS (
    SELECT sheet_id, map(list(field_name), list(column_no)) AS place
    FROM header_mapping
    GROUP BY sheet_id
)
SELECT
    sheet_id, folder, kind, place, layout, first_column, second_column,
    CASE WHEN kind NOT IN ('Base', 'BP', 'PY', 'ZY', 'Exception') THEN 'unknown_kind'
         WHEN place['customer'] IS NULL THEN 'no_key_columns'
         WHEN kind IN ('BP', 'PY', 'ZY') AND place['partner'] IS NULL THEN 'no_key_columns'
         WHEN kind = 'Exception' AND place['so'] IS NULL THEN 'no_key_columns'
         WHEN layout = 'ambiguous' THEN 'ambiguous_blocks'
         ELSE 'ok' END AS sheet_status
FROM sheet_headers
LEFT JOIN mapped USING (sheet_id)
LEFT JOIN block_layout USING (sheet_id)
