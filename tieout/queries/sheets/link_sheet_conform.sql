SELECT
    sheet_id, row_ord, folder, kind AS link_role,
    (cells[place['customer']]).$cell.$repaired.$key AS customer,
    (cells[place['partner']]).$cell.$repaired.$key AS partner
FROM sheet_rows
JOIN sheet_fields USING (sheet_id)
WHERE kind IN ('BP', 'PY', 'ZY') AND customer <> '' AND partner <> ''
