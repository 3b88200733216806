SELECT folder, tax AS tax_id, bp, verdict, so, customer, py, zy, count(*) OVER same AS findings
FROM (
    SELECT c.*, so, (tax_id).$stripped AS tax
    FROM partner_checks c
    JOIN master_survivorship USING (folder, customer)
    WHERE verdict <> 'clean'
)
WINDOW same AS (PARTITION BY folder, tax, bp, verdict)
QUALIFY row_number() OVER (same ORDER BY so, customer, py, zy) = 1
