WITH compared AS (
    SELECT *, (tax_id).$repaired AS tax, (block1).$code AS code1, (block2).$code AS code2
    FROM master_conform
    WHERE customer <> ''
)
SELECT
    folder, customer,
    count(*) AS source_rows,
    count(DISTINCT tax) AS tax_variants,
    count(DISTINCT (code1, code2)) AS block_variants,
    arg_min(tax, row_ord) = '' AND bool_or(tax <> '') AS lost_tax_id,
    arg_min(code1, row_ord) <> 'M' AND bool_or(code1 = 'M') AS lost_bill_to
FROM compared
GROUP BY folder, customer
HAVING tax_variants > 1 OR block_variants > 1
