SELECT *
FROM reconcile_pairs
WHERE group_name = '3802_3804'
