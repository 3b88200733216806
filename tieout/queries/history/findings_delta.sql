WITH earlier AS (
    WITH master_conform AS (
        SELECT * EXCLUDE (recency)
        FROM conformed_files
        QUALIFY recency = least(2, max(recency) OVER (PARTITION BY folder))
    )
    SELECT * FROM ({partner_checks given master_conform})
)
SELECT
    folder, customer, bp, py, zy, b.verdict AS verdict_before, n.verdict AS verdict_now,
    CASE WHEN coalesce(b.verdict, 'clean') = 'clean' THEN 'new'
         WHEN coalesce(n.verdict, 'clean') = 'clean' THEN 'resolved'
         WHEN b.verdict = n.verdict THEN 'open'
         ELSE 'changed' END AS delta
FROM earlier b
FULL JOIN partner_checks n USING (folder, customer, bp, py, zy)
WHERE b.verdict <> 'clean' OR n.verdict <> 'clean'
