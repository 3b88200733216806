-- One surviving record per master file and numbered customer.
SELECT
    folder, customer, recency, modified_at, so,
    coalesce(
        min((name).$stripped) FILTER (regexp_matches(name, '[А-Яа-яЁё]')) OVER same,
        min(nullif((name).$stripped, '')) OVER same,
        ''
    ) AS name,
    tax_id, cgrp, grp4, search_term2, sdst, a7, block1, block2
FROM conformed_files
JOIN block_swap_vote USING (folder, recency)
WHERE customer <> ''
WINDOW same AS (PARTITION BY folder, recency, customer)
QUALIFY row_ord = min(row_ord) OVER same
