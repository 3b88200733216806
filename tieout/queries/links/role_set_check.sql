WITH sets AS (
    SELECT
        folder, customer,
        coalesce(list_sort(list(DISTINCT bp) FILTER (bp <> '')), []) AS bps,
        coalesce(list_sort(list(DISTINCT py) FILTER (py <> '')), []) AS pys,
        coalesce(list_sort(list(DISTINCT zy) FILTER (zy <> '')), []) AS zys,
        count(*) AS checked_rows,
        count(*) FILTER (NOT roles_agree) AS disagreeing_rows
    FROM partner_checks
    GROUP BY folder, customer
)
SELECT
    folder, customer, len(bps) AS bp_count, len(pys) AS py_count, len(zys) AS zy_count,
    CASE WHEN bp_count + py_count + zy_count = 0 THEN 'no_links'
         WHEN 0 IN (bp_count, py_count, zy_count) THEN 'role_missing'
         WHEN bps <> pys OR bps <> zys THEN 'different'
         WHEN bp_count = 1 THEN 'same_single'
         ELSE 'same_multiple' END AS set_state,
    checked_rows, disagreeing_rows
FROM sets
