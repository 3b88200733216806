SELECT group_name, customer, folder, name, tax_id, block1, block2
FROM master_survivorship
JOIN org_groups USING (folder)
WHERE customer <> ''
QUALIFY row_number() OVER (PARTITION BY group_name, customer ORDER BY group_pos, folder) = 1
