-- Every delivery with every grouped folder, and whether the folder has a master file in it.
SELECT
    d.delivery_id, g.*,
    EXISTS (
        FROM extract_manifest m
        WHERE kind = 'Base' AND m.delivery_id = d.delivery_id AND m.folder = g.folder
    ) AS present
FROM (SELECT DISTINCT delivery_id FROM workbooks) d, org_groups g
