-- The mismatch lines of four weekly runs, each of which sees only the files modified by its day.
SELECT 1 AS run_no, * FROM (
    WITH master_rows AS (SELECT * FROM master_rows WHERE modified_at::DATE <= '2025-03-10'),
        partner_links AS (SELECT * FROM partner_links WHERE modified_at::DATE <= '2025-03-10')
    SELECT * FROM ({mismatch_report})
)
UNION ALL
SELECT 2, * FROM (
    WITH master_rows AS (SELECT * FROM master_rows WHERE modified_at::DATE <= '2025-03-17'),
        partner_links AS (SELECT * FROM partner_links WHERE modified_at::DATE <= '2025-03-17')
    SELECT * FROM ({mismatch_report})
)
UNION ALL
SELECT 3, * FROM (
    WITH master_rows AS (SELECT * FROM master_rows WHERE modified_at::DATE <= '2025-03-24'),
        partner_links AS (SELECT * FROM partner_links WHERE modified_at::DATE <= '2025-03-24')
    SELECT * FROM ({mismatch_report})
)
UNION ALL
SELECT 4, * FROM (
    WITH master_rows AS (SELECT * FROM master_rows WHERE modified_at::DATE <= '2025-03-31'),
        partner_links AS (SELECT * FROM partner_links WHERE modified_at::DATE <= '2025-03-31')
    SELECT * FROM ({mismatch_report})
)
