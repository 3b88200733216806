SELECT
    e.group_name, e.partner, s.name_hit, s.group_hit, s.block_hit, s.tax_hit,
    count(*) FILTER (link_role = 'BP') AS bp_links,
    count(*) FILTER (link_role = 'PY') AS py_links,
    count(*) FILTER (link_role = 'ZY') AS zy_links,
    count(DISTINCT (e.folder, e.customer)) AS customers
FROM partner_enrichment e
SEMI JOIN partner_checks USING (folder, customer)
JOIN group_lookup k ON k.group_name = e.group_name AND k.customer = e.partner
JOIN scope_filter s ON s.folder = k.folder AND s.customer = k.customer
WHERE NOT s.in_scope
GROUP BY ALL
