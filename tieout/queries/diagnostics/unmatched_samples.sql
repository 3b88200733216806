SELECT
    folder, link_role,
    row_number() OVER (PARTITION BY folder, link_role ORDER BY row_ord)::INT AS sample_no,
    customer
FROM attachment_steps
JOIN master_survivorship USING (folder, customer)
WHERE partner = ''
QUALIFY sample_no <= 15
