-- The rows of the customers that are not excepted, after each role has been attached in turn.
SELECT folder, customer, 'BP' AS link_role, bp AS partner
FROM (SELECT DISTINCT folder, customer, bp FROM partner_attachment)
UNION ALL
SELECT folder, customer, 'PY', py
FROM (SELECT DISTINCT folder, customer, bp, py FROM partner_attachment)
UNION ALL
SELECT folder, customer, 'ZY', zy
FROM partner_attachment
