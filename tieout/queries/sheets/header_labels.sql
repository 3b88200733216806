WITH based AS (
    SELECT sheet_id, column_no, coalesce(nullif((cell).$stripped, ''), 'col') AS base
    FROM (
        SELECT sheet_id, generate_subscripts(header_cells, 1)::INT AS column_no,
               unnest(header_cells) AS cell
        FROM sheet_headers
    )
)
SELECT
    sheet_id, column_no,
    concat_ws(
        '.', base, nullif(row_number() OVER (PARTITION BY sheet_id, base ORDER BY column_no) - 1, 0)
    ) AS label
FROM based
