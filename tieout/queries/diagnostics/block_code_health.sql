SELECT
    g.folder,
    (SELECT count(*) FROM bill_to_accounts b WHERE b.folder = g.folder) AS m_customers,
    count(*) FILTER (bp_type = 'Bill-to') AS m_bp_rows,
    count(*) FILTER (verdict <> 'clean') AS findings,
    count(*) FILTER (verdict = 'ship_to_linked_to_ship_to') AS ship_to_findings,
    (SELECT count(*) FROM bill_to_report r WHERE r.folder = g.folder) AS candidates,
    ship_to_findings > 1000 AS alert
FROM org_groups g
LEFT JOIN partner_checks USING (folder)
GROUP BY g.folder
