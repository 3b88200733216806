WITH pairs AS (
    SELECT e.*, (m.tax_id).$stripped AS tax_id,
           (m.tax_id).$repaired AS own, (e.partner_tax_id).$repaired AS other
    FROM partner_enrichment e
    JOIN master_survivorship m USING (folder, customer)
    SEMI JOIN partner_checks USING (folder, customer)
)
SELECT
    folder, link_role, customer, partner, tax_id, partner_tax_id,
    CASE WHEN NOT partner_found THEN 'partner_unknown'
         WHEN own = other THEN 'spelling'
         WHEN own = '' OR other = '' THEN 'one_blank'
         WHEN (own).$key = (other).$key THEN 'leading_zeros'
         ELSE 'different' END AS cause
FROM pairs
WHERE tax_id <> partner_tax_id
