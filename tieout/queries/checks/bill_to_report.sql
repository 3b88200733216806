SELECT
    s.group_name, s.folder,
    row_number() OVER (
        PARTITION BY s.folder
        ORDER BY s.tax_id, s.customer, b.status <> 'active', b.status <> 'block', b.customer
    ) AS line_no,
    s.folder AS so, s.customer, s.name, s.tax_id, s.cgrp, s.grp4, s.search_term2, s.sdst, s.a7,
    s.block1, s.block2, s.cust_type, s.bp AS bp_now, 'TRUE' AS check_self,
    b.so AS bp_so, b.customer AS bp_customer, b.name AS bp_name, b.tax_id AS bp_tax_id,
    b.cgrp AS bp_cgrp, b.block1 AS bp_block1, b.block2 AS bp_block2, b.status AS bp_status
FROM self_billed_ship_tos s
JOIN bill_to_accounts b USING (folder, tax_repaired)
