WITH lists AS (
    SELECT
        so, customer,
        last(comment_om ORDER BY row_ord) FILTER (source_folder IS NULL) AS incoming,
        last(comment_om ORDER BY source_folder, row_ord) FILTER (source_folder IS NOT NULL) AS kept
    FROM keyed_exceptions
    GROUP BY so, customer
)
SELECT
    so, customer, coalesce(incoming, kept) AS comment_om, kept AS previous_comment,
    CASE WHEN kept IS NULL THEN 'inserted'
         WHEN incoming IS NULL THEN 'kept'
         WHEN incoming = kept THEN 'unchanged'
         ELSE 'updated' END AS merge_action
FROM lists
