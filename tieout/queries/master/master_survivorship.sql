SELECT
    folder, customer, row_ord, so,
    coalesce(
        min((name).$stripped) FILTER (regexp_matches(name, '[А-Яа-яЁё]')) OVER same,
        min(nullif((name).$stripped, '')) OVER same,
        ''
    ) AS name,
    tax_id, cgrp, grp4, search_term2, sdst, a7, block1, block2,
    count(*) OVER same AS source_rows
FROM master_conform
WINDOW same AS (PARTITION BY folder, customer)
QUALIFY row_ord = min(row_ord) OVER same
