-- The link rows of the three roles with their keys, valid or not.
SELECT
    folder, link_role, file_name, modified_at,
    (kunnr).$cell.$repaired.$key AS customer,
    (ktonr).$cell.$repaired.$key AS partner,
    customer <> '' AND partner <> '' AS is_valid
FROM partner_links
WHERE link_role IN ('BP', 'PY', 'ZY')
