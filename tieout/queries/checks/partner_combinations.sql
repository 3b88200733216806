-- Every customer of the grouped folders, excepted or not, with each combination of its partners.
SELECT coalesce(COLUMNS(*), '')
FROM (
    SELECT
        g.group_name, m.folder, m.customer,
        b.partner AS bp, b.partner_name AS bp_name, b.partner_tax_id AS bp_tax_id,
        b.partner_block1 AS bp_block1, b.partner_block2 AS bp_block2,
        p.partner AS py, p.partner_name AS py_name, p.partner_tax_id AS py_tax_id,
        p.partner_block1 AS py_block1, p.partner_block2 AS py_block2,
        z.partner AS zy, z.partner_name AS zy_name, z.partner_tax_id AS zy_tax_id,
        z.partner_block1 AS zy_block1, z.partner_block2 AS zy_block2
    FROM master_survivorship m
    JOIN org_groups g USING (folder)
    LEFT JOIN (FROM partner_enrichment WHERE link_role = 'BP') b USING (folder, customer)
    LEFT JOIN (FROM partner_enrichment WHERE link_role = 'PY') p USING (folder, customer)
    LEFT JOIN (FROM partner_enrichment WHERE link_role = 'ZY') z USING (folder, customer)
)
