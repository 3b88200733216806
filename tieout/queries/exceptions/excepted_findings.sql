SELECT
    c.group_name, c.folder, c.customer, bp, py, zy, verdict,
    coalesce(x.comment_om, '') AS comment_om
FROM checks_ignoring_exceptions c
ANTI JOIN exception_filter USING (folder, customer)
JOIN master_survivorship m USING (folder, customer)
LEFT JOIN exception_list x ON x.so = (m.so).$repaired AND x.customer = c.customer
WHERE verdict <> 'clean'
