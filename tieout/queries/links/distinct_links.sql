SELECT DISTINCT folder, link_role, customer, partner
FROM keyed_links
WHERE is_valid
