SELECT
    folder, group_name, group_pos,
    folder IN (SELECT folder FROM master_rows) AS has_master,
    (SELECT count(*) FROM mismatch_report r WHERE r.folder = g.folder) AS findings,
    (SELECT count(*) FROM bill_to_report r WHERE r.folder = g.folder) AS candidates,
    '31.03.2025' AS report_date,
    folder || ' Несоответствия' AS mismatch_sheet,
    folder || ' Привязка Bill-to по ИНН' AS bill_to_sheet
FROM org_groups g
