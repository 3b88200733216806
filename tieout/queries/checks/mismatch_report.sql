WITH lines AS (
    SELECT
        c.group_name, folder,
        if((so).$repaired = '', folder, so) AS so,
        customer, name, tax_id, cgrp, grp4, search_term2, sdst, a7, block1, block2, cust_type,
        bp, bp_name, bp_tax_id, bp_block1, bp_block2, bp_type,
        py, py_name, py_tax_id, py_block1, py_block2,
        zy, zy_name, zy_tax_id, zy_block1, zy_block2,
        upper(roles_agree::VARCHAR) AS check_roles,
        upper(tax_agrees::VARCHAR) AS check_tax,
        upper(self_billed::VARCHAR) AS check_self,
        CASE verdict
            WHEN 'role_mismatch' THEN 'Несоответствие BP-PY-ZY'
            WHEN 'role_and_tax_mismatch'
                THEN 'Несоответствие BP-PY-ZY; несоответствие ИНН Cust и BP'
            WHEN 'tax_mismatch' THEN 'Несоответствие ИНН Cust и BP'
            WHEN 'bp_deleted' THEN 'BP помечен на удаление'
            WHEN 'bill_to_linked_elsewhere' THEN 'Bill-to прикреплён к другому Bill-to'
            WHEN 'ship_to_linked_to_ship_to' THEN 'Ship-to прикреплён к BP без OB M'
        END AS verdict_label,
        '' AS comment_om
    FROM partner_checks c
    JOIN partner_attachment USING (folder, customer, bp, py, zy)
    JOIN master_survivorship USING (folder, customer)
    WHERE verdict <> 'clean'
)
SELECT
    group_name, folder,
    row_number() OVER (
        PARTITION BY folder ORDER BY l.verdict_label, l.customer, l.bp, l.py, l.zy
    ) AS line_no,
    (COLUMNS(* EXCLUDE (group_name, folder))).$report_text
FROM lines l
