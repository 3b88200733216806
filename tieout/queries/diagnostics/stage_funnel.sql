WITH fan_outs AS (SELECT folder, customer, count(*) AS n FROM partner_checks GROUP BY ALL)
SELECT
    folder,
    (SELECT count(*) FROM master_conform WHERE folder = g.folder) AS raw_rows,
    (SELECT count(*) FROM master_survivorship WHERE folder = g.folder) AS after_dedup,
    (SELECT count(*) FROM exception_filter WHERE folder = g.folder) AS after_exceptions,
    (SELECT count(*) FROM partner_attachment WHERE folder = g.folder) AS after_joins,
    (SELECT count(*) FROM partner_checks WHERE folder = g.folder) AS after_scope,
    (SELECT count(*) FROM partner_checks WHERE folder = g.folder AND verdict <> 'clean')
        AS findings,
    (SELECT coalesce(max(n), 0) FROM fan_outs WHERE folder = g.folder) AS worst_fan_out
FROM org_groups g
