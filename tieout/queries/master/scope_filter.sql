SELECT
    folder, customer,
    regexp_matches(
        lower(name), 'sampling|сэмплинг|самплинг|семплинг|dummy|дамми|внутреннее|внп|bf_|test|тест'
    ) AS name_hit,
    (cgrp).$code = 'Z' AS group_hit,
    (block1).$code IN ('S', 'PR') OR (block2).$code IN ('S', 'PR') AS block_hit,
    contains(tax_id, '1111111111') OR contains(tax_id, '2222222222') AS tax_hit,
    NOT (name_hit OR group_hit OR block_hit OR tax_hit) AS in_scope
FROM master_survivorship
