-- All bill-to accounts, whether or not they are checked themselves.
SELECT
    *,
    (tax_id).$repaired AS tax_repaired,
    CASE (block2).$code WHEN 'M' THEN 'active' WHEN '' THEN 'Ошибка для OB' ELSE 'block' END
        AS status
FROM master_survivorship
WHERE (block1).$code = 'M'
