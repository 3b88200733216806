WITH flagged AS (
    SELECT
        group_name, folder, customer,
        coalesce(list(DISTINCT bp) FILTER (
            tax_agrees AND bp_name <> ''
            AND (self_billed OR (cust_type = 'Ship-to' AND bp_type = 'Bill-to'))
        ), []) AS sound
    FROM partner_checks
    JOIN partner_attachment USING (group_name, folder, customer, bp, py, zy)
    GROUP BY ALL
    HAVING bool_or(verdict <> 'clean')
), wanted AS (
    SELECT group_name, folder, customer, unnest(['BP', 'PY', 'ZY']) AS link_role, sound[1] AS partner
    FROM flagged
    WHERE len(sound) = 1
), present AS (
    SELECT group_name, folder, customer, link_role, partner
    FROM flagged
    JOIN distinct_links USING (folder, customer)
    WHERE len(sound) = 1
)
SELECT *, 'add' AS plan_action FROM (FROM wanted EXCEPT FROM present)
UNION ALL
SELECT *, 'remove' FROM (FROM present EXCEPT FROM wanted)
UNION ALL
SELECT
    group_name, folder, customer, '', '',
    if(len(sound) = 0, 'no_sound_partner', 'several_sound_partners')
FROM flagged
WHERE len(sound) <> 1
