WITH unrepaired AS (
    WITH block_swap_vote AS (SELECT * REPLACE (false AS swapped) FROM block_swap_vote)
    SELECT * FROM ({partner_checks given block_swap_vote})
)
SELECT
    folder, u.verdict AS verdict_unrepaired, c.verdict AS verdict_repaired, count(*) AS checked_rows
FROM partner_checks c
FULL JOIN unrepaired u USING (folder, customer, bp, py, zy)
GROUP BY ALL
