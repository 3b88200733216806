SELECT so, customer, last(comment_om ORDER BY source_folder NULLS LAST, row_ord) AS comment_om
FROM keyed_exceptions
GROUP BY so, customer
