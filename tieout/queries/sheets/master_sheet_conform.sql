WITH picked AS (
    SELECT
        sheet_id, row_ord,
        (cells[place['so']]).$cell AS so,
        (cells[place['customer']]).$cell.$repaired.$key AS customer,
        (cells[place['name']]).$cell AS name,
        (cells[place['tax_id']]).$cell AS tax_id,
        (cells[place['cgrp']]).$cell AS cgrp,
        (cells[place['grp4']]).$cell AS grp4,
        (cells[place['search_term2']]).$cell AS search_term2,
        (cells[place['sdst']]).$cell AS sdst,
        (cells[place['a7']]).$cell AS a7,
        (cells[first_column]).$cell AS a,
        (cells[second_column]).$cell AS b,
        layout
    FROM sheet_rows
    JOIN sheet_fields USING (sheet_id)
    WHERE kind = 'Base' AND sheet_status = 'ok'
),
votes AS (
    SELECT
        sheet_id,
        layout = 'pair' AND count(*) FILTER ((b).$code = 'M') > count(*) FILTER ((a).$code = 'M')
            AS swapped
    FROM picked
    GROUP BY sheet_id, layout
)
SELECT * EXCLUDE (a, b, layout, swapped), if(swapped, b, a) AS block1, if(swapped, a, b) AS block2
FROM picked
JOIN votes USING (sheet_id)
