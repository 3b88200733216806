WITH active AS (
    SELECT group_name, group_pos, folder, customer, tax_repaired
    FROM bill_to_accounts
    JOIN org_groups USING (folder)
    WHERE status = 'active' AND customer <> '' AND tax_repaired <> ''
)
SELECT
    s.group_name, s.folder, s.customer,
    count(a.customer) OVER same AS options,
    a.customer AS proposed_bp,
    a.folder AS proposed_folder
FROM self_billed_ship_tos s
LEFT JOIN active a
    ON a.group_name = s.group_name AND a.tax_repaired = s.tax_repaired AND a.customer <> s.customer
WINDOW same AS (PARTITION BY s.folder, s.customer)
QUALIFY 1 = row_number() OVER (
    same ORDER BY a.folder <> s.folder, a.group_pos, a.customer, a.folder
)
