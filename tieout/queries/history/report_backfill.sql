WITH sightings AS (
    SELECT
        group_name, folder, customer, verdict_label, run_no, count(*) AS lines,
        run_no - row_number() OVER (PARTITION BY folder, customer, verdict_label ORDER BY run_no)
            AS series
    FROM archived_findings
    GROUP BY group_name, folder, customer, verdict_label, run_no
)
SELECT
    group_name, folder, customer, verdict_label,
    DATE '2025-03-03' + 7 * min(run_no) AS opened_on,
    CASE WHEN max(run_no) < 4 THEN DATE '2025-03-10' + 7 * max(run_no) END AS closed_on,
    count(*)::INTEGER AS runs_open,
    arg_max(lines, run_no) AS last_lines
FROM sightings
GROUP BY group_name, folder, customer, verdict_label, series
