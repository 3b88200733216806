SELECT folder, check_name, check_value, count(*) AS checked_rows
FROM (
    SELECT
        folder,
        unnest(['cust_type', 'bp_type', 'self_billed']) AS check_name,
        unnest([cust_type, bp_type, upper(self_billed::VARCHAR)]) AS check_value
    FROM partner_checks
)
GROUP BY ALL
