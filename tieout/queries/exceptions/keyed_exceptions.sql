-- The exception rows that name both an organisation and a customer.
SELECT *
FROM (
    SELECT
        row_ord, source_folder,
        (so).$cell.$repaired AS so,
        (kunnr).$cell.$repaired.$key AS customer,
        (comment_om).$cell AS comment_om
    FROM exception_rows
)
WHERE so <> '' AND customer <> ''
