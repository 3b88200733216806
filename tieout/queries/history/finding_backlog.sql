WITH runs AS (
    SELECT group_name, folder, DATE '2025-03-03' + 7 * unnest([1, 2, 3, 4]) AS run_date
    FROM org_groups
)
SELECT
    group_name, folder, run_date,
    count(*) FILTER (opened_on = run_date) AS opened,
    count(*) FILTER (closed_on = run_date) AS closed,
    count(*) FILTER (opened_on <= run_date AND coalesce(closed_on > run_date, true)) AS still_open
FROM runs
LEFT JOIN report_backfill USING (group_name, folder)
GROUP BY ALL
