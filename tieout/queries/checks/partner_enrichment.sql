SELECT
    g.group_name, l.folder, l.link_role, l.customer, l.partner,
    k.customer IS NOT NULL AS partner_found,
    coalesce((k.name).$partner_text, '') AS partner_name,
    coalesce((k.tax_id).$partner_text, '') AS partner_tax_id,
    coalesce((k.block1).$partner_text, '') AS partner_block1,
    coalesce((k.block2).$partner_text, '') AS partner_block2
FROM distinct_links l
JOIN org_groups g ON g.folder = l.folder
LEFT JOIN group_lookup k ON k.group_name = g.group_name AND k.customer = l.partner
