WITH seen AS (
    SELECT
        sheet_id,
        max(column_no) FILTER (label = 'OrBlk') AS plain,
        max(column_no) FILTER (label = 'OrBlk.1') AS repeated,
        max(column_no) FILTER (label IN ('OrBlk1', 'OrBlk 1')) AS one,
        max(column_no) FILTER (label IN ('OrBlk2', 'OrBlk 2')) AS two
    FROM sheet_headers
    LEFT JOIN header_labels USING (sheet_id)
    WHERE kind = 'Base'
    GROUP BY sheet_id
),
chosen AS (
    SELECT
        sheet_id,
        plain + one + coalesce(two, repeated) IS NOT NULL AS ambiguous,
        CASE WHEN ambiguous THEN [NULL, NULL]
             WHEN plain IS NOT NULL THEN [plain, coalesce(two, repeated, one)]
             ELSE [one, two] END AS pair
    FROM seen
)
SELECT
    sheet_id,
    if(ambiguous, 'ambiguous', ['absent', 'single', 'pair'][list_count(pair) + 1]) AS layout,
    pair[1] AS first_column,
    pair[2] AS second_column
FROM chosen
