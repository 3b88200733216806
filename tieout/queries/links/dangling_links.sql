SELECT
    l.folder, l.link_role, l.customer, l.partner,
    own.customer IS NULL AS owner_missing,
    k.customer IS NULL AS partner_missing,
    CASE WHEN k.customer IS NULL THEN (
        SELECT min(folder) FROM master_survivorship m WHERE m.customer = l.partner
    ) END AS partner_elsewhere
FROM distinct_links l
JOIN org_groups g ON g.folder = l.folder
LEFT JOIN master_survivorship own ON own.folder = l.folder AND own.customer = l.customer
LEFT JOIN group_lookup k ON k.group_name = g.group_name AND k.customer = l.partner
WHERE owner_missing OR partner_missing
