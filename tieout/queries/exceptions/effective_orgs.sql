-- The organisation whose exceptions apply to each surviving record.
SELECT folder, customer, row_ord, coalesce(nullif((so).$repaired, ''), folder) AS effective_so
FROM master_survivorship
