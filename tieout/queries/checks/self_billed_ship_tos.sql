-- The ship-tos without findings that are billed to themselves.
SELECT group_name, m.*, cust_type, bp, (tax_id).$repaired AS tax_repaired
FROM partner_checks
JOIN master_survivorship m USING (folder, customer)
WHERE verdict = 'clean' AND cust_type = 'Ship-to' AND self_billed
