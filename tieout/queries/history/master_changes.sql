SELECT
    folder, customer,
    CASE WHEN o.recency IS NULL THEN 'added'
         WHEN n.recency IS NULL THEN 'removed'
         ELSE 'changed' END AS change_type,
    concat_ws(
        ',',
        CASE WHEN n.so <> o.so THEN 'so' END,
        CASE WHEN n.name <> o.name THEN 'name' END,
        CASE WHEN n.tax_id <> o.tax_id THEN 'tax_id' END,
        CASE WHEN n.cgrp <> o.cgrp THEN 'cgrp' END,
        CASE WHEN n.grp4 <> o.grp4 THEN 'grp4' END,
        CASE WHEN n.search_term2 <> o.search_term2 THEN 'search_term2' END,
        CASE WHEN n.sdst <> o.sdst THEN 'sdst' END,
        CASE WHEN n.a7 <> o.a7 THEN 'a7' END,
        CASE WHEN n.block1 <> o.block1 THEN 'block1' END,
        CASE WHEN n.block2 <> o.block2 THEN 'block2' END
    ) AS changed_fields
FROM (FROM file_survivors WHERE recency = 1) n
FULL JOIN (FROM file_survivors WHERE recency = 2) o USING (folder, customer)
WHERE folder IN (SELECT folder FROM block_swap_vote WHERE recency = 2)
    AND (change_type <> 'changed' OR changed_fields <> '')
