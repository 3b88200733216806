-- The verdicts that would hold if there were no exceptions.
SELECT
    group_name, folder, customer, bp, py, zy,
    if((block1).$code = 'M', 'Bill-to', 'Ship-to') AS cust_type,
    if((bp_block1).$code = 'M', 'Bill-to', 'Ship-to') AS bp_type,
    bp = py AND py = zy AS roles_agree,
    (tax_id).$stripped = bp_tax_id AS tax_agrees,
    customer = bp AS self_billed,
    CASE WHEN NOT roles_agree AND tax_agrees THEN 'role_mismatch'
         WHEN NOT roles_agree THEN 'role_and_tax_mismatch'
         WHEN NOT tax_agrees THEN 'tax_mismatch'
         WHEN bp_name = '' THEN 'bp_deleted'
         WHEN cust_type = 'Bill-to' AND NOT self_billed THEN 'bill_to_linked_elsewhere'
         WHEN cust_type = 'Ship-to' AND bp_type = 'Ship-to' AND NOT self_billed
             THEN 'ship_to_linked_to_ship_to'
         ELSE 'clean' END AS verdict
FROM partner_combinations
JOIN master_survivorship USING (folder, customer)
JOIN scope_filter USING (folder, customer)
WHERE in_scope
