SELECT group_name, folder, customer, bp, py, zy, verdict
FROM partner_checks
WHERE verdict <> 'clean'
