-- The rows of every master file, current or not, in the fixed schema.
SELECT
    row_ord, folder, recency,
    (so).$cell AS so,
    (kunnr).$cell.$repaired.$key AS customer,
    (name1).$cell AS name,
    (tax_number1).$cell AS tax_id,
    (cgrp).$cell AS cgrp,
    (grp4).$cell AS grp4,
    (search_term2).$cell AS search_term2,
    (sdst).$cell AS sdst,
    (a7).$cell AS a7,
    (if(swapped, orblk_b, orblk_a)).$cell AS block1,
    (if(swapped, orblk_a, orblk_b)).$cell AS block2
FROM master_rows
JOIN block_swap_vote USING (folder, file_name, modified_at)
