WITH cells AS (
    SELECT
        folder, file_name, modified_at, column_name,
        CASE WHEN cell IS NULL THEN 'null'
             WHEN (cell).$cell <> cell THEN 'mark'
             WHEN (cell).$stripped = '' THEN 'blank'
             WHEN (cell).$stripped <> cell THEN 'padded'
             ELSE 'plain' END AS state
    FROM master_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        so, kunnr, name1, tax_number1, cgrp, grp4, search_term2, sdst, a7, orblk_a, orblk_b
    ))
)
SELECT
    folder, file_name, modified_at, column_name,
    count(*) FILTER (state = 'null') AS null_cells,
    count(*) FILTER (state = 'mark') AS mark_cells,
    count(*) FILTER (state = 'blank') AS blank_cells,
    count(*) FILTER (state = 'padded') AS padded_cells,
    count(*) FILTER (state = 'plain') AS plain_cells
FROM cells
GROUP BY ALL
