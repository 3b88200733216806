WITH shared AS (
    SELECT ['SO', 'Customer', 'Name', 'Tax Number 1', 'CGrp', 'Grp4', 'Search Term 2', 'SDst', 'A7',
            'OrBlk1', 'OrBlk2', 'Cust OrBlk Bill-to'] AS start
),
headers (sheet, texts) AS (
    SELECT 'mismatch', start || [
        'BP', 'BP Name', 'BP Tax Number 1', 'BP OrBlk1', 'BP OrBlk2', 'BP OrBlk Bill-to',
        'PY', 'PY Name', 'PY Tax Number 1', 'PY OrBlk1', 'PY OrBlk2',
        'ZY', 'ZY Name', 'ZY Tax Number 1', 'ZY OrBlk1', 'ZY OrBlk2',
        'Check BP-PY-ZY', 'Check Tax Number Cust&BP', 'Check Cust&BP',
        'Comment MD Analyst', 'Комментарий OM'
    ] FROM shared
    UNION ALL
    SELECT 'bill_to', start || [
        'BP now', 'Check Cust&BP', 'BP SO', 'BP Customer', 'BP Name', 'BP Tax Number 1', 'BP CGrp',
        'BP OrBlk1', 'BP OrBlk2', 'BP status'
    ] FROM shared
),
lines (sheet, cells) AS (
    SELECT 'mismatch', list_value(*COLUMNS(* EXCLUDE (group_name, folder, line_no)))
    FROM mismatch_report
    UNION ALL
    SELECT 'bill_to', list_value(*COLUMNS(* EXCLUDE (group_name, folder, line_no)))
    FROM bill_to_report
)
SELECT
    sheet, column_no::INT AS column_no, header_text,
    count(*) FILTER (cell <> '') AS filled_cells,
    coalesce(sum(length(cell)), 0)::BIGINT AS total_chars
FROM (
    SELECT sheet, generate_subscripts(texts, 1) AS column_no, unnest(texts) AS header_text
    FROM headers
)
LEFT JOIN (
    SELECT sheet, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
    FROM lines
) USING (sheet, column_no)
GROUP BY ALL
