WITH states AS (
    SELECT
        folder, customer, recency, modified_at,
        (tax_id).$repaired AS tax_repaired,
        (block1).$code AS block1_code,
        (block2).$code AS block2_code
    FROM file_survivors
),
islands AS (
    SELECT *, recency - row_number() OVER (
        PARTITION BY folder, customer, tax_repaired, block1_code, block2_code ORDER BY recency
    ) AS island
    FROM states
),
versions AS (
    SELECT
        folder, customer, tax_repaired, block1_code, block2_code, island,
        min(modified_at) AS valid_from, min(recency) AS newest
    FROM islands
    GROUP BY ALL
)
SELECT
    v.folder, customer,
    row_number() OVER (PARTITION BY v.folder, customer ORDER BY newest DESC)::INT AS version_no,
    tax_repaired, block1_code, block2_code, valid_from, later.modified_at AS valid_to
FROM versions v
LEFT JOIN block_swap_vote later ON later.folder = v.folder AND later.recency = v.newest - 1
