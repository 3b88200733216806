SELECT *
FROM partner_combinations
SEMI JOIN exception_filter USING (folder, customer)
