WITH found AS (
    SELECT
        c.*, partner_found, partner_name,
        count(*) OVER (PARTITION BY c.group_name, bp, verdict) AS n
    FROM partner_checks c
    JOIN partner_enrichment e USING (folder, customer)
    WHERE verdict <> 'clean' AND e.link_role = 'BP' AND e.partner = c.bp
),
partners AS (
    SELECT
        group_name, bp, partner_found, partner_name AS bp_name,
        count(DISTINCT (folder, customer)) AS customers,
        count(*) AS findings,
        first(verdict ORDER BY n DESC, verdict) AS top_verdict
    FROM found
    GROUP BY ALL
)
SELECT
    group_name,
    row_number() OVER (
        PARTITION BY group_name ORDER BY customers DESC, findings DESC, bp
    )::INT AS rank_no,
    * EXCLUDE (group_name)
FROM partners
QUALIFY rank_no <= 100
