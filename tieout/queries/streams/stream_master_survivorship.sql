SELECT *
FROM master_survivorship
