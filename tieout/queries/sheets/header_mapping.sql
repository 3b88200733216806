-- An alias that ends in * needs exactly its case.
WITH fields (kinds, field_name, aliases) AS (VALUES
    (['Base'], 'so', ['sorg#', 'sorg.', 'vkorg', 'so', 'sales org.', 'VKORD*']),
    (['Base'], 'customer', ['customer', 'kunnr']),
    (['Base'], 'name', ['Name*', 'NAME1*']),
    (['Base'], 'tax_id', ['Tax Number 1*', 'STCD*']),
    (['Base'], 'cgrp', ['CGrp*']),
    (['Base'], 'grp4', ['grp4', 'group4']),
    (['Base'], 'search_term2', ['Search Term 2*']),
    (['Base'], 'sdst', ['SDst*']),
    (['Base'], 'a7', ['A7*']),
    (['BP', 'PY', 'ZY'], 'customer', ['kunnr', 'customer', 'sold-to', 'sold-to party', 'sold to']),
    (['BP', 'PY', 'ZY'], 'partner',
        ['ktonr', 'kunn2', 'partner', 'partner number', 'bp', 'py', 'zy']),
    (['Exception'], 'so', ['so', 'sorg#', 'sorg.', 'vkorg']),
    (['Exception'], 'customer', ['customer', 'kunnr']),
    (['Exception'], 'comment_om', ['comment om', 'comment', 'комментарий'])
),
tried AS (
    SELECT
        h.sheet_id, field_name, column_no,
        coalesce(
            list_position(aliases, lower(upper(label))), list_position(aliases, label || '*')
        ) AS preference
    FROM sheet_headers h
    JOIN fields ON list_contains(kinds, kind)
    LEFT JOIN header_labels l ON l.sheet_id = h.sheet_id
)
SELECT
    sheet_id, field_name,
    first(column_no ORDER BY preference, column_no DESC) FILTER (preference IS NOT NULL)
        AS column_no
FROM tried
GROUP BY sheet_id, field_name
