SELECT
    group_name, customer,
    string_agg(folder, ',' ORDER BY group_pos, folder) AS folders,
    count(DISTINCT name) > 1 AS name_differs,
    count(DISTINCT (tax_id).$stripped) > 1 AS tax_differs,
    count(DISTINCT (block1).$code = 'M') > 1 AS type_differs
FROM master_survivorship
JOIN org_groups USING (folder)
WHERE customer <> ''
GROUP BY group_name, customer
HAVING name_differs OR tax_differs OR type_differs
