SELECT
    group_name, folder, 'mismatch' AS sheet, line_no, customer,
    bp AS partner, verdict_label AS outcome
FROM mismatch_report
UNION ALL
SELECT group_name, folder, 'bill_to', line_no, customer, bp_customer, bp_status
FROM bill_to_report
