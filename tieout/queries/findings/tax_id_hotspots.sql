WITH counts AS (
    SELECT
        folder, tax_repaired, ship_tos,
        count(status) AS bill_tos,
        count(*) FILTER (status = 'active') AS active_bill_tos,
        ship_tos * bill_tos AS report_rows
    FROM (SELECT folder, tax_repaired, count(*) AS ship_tos FROM self_billed_ship_tos GROUP BY ALL)
    LEFT JOIN bill_to_accounts USING (folder, tax_repaired)
    GROUP BY folder, tax_repaired, ship_tos
)
SELECT
    *,
    coalesce(report_rows / nullif(sum(report_rows) OVER (PARTITION BY folder), 0), 0)
        AS report_share
FROM counts
