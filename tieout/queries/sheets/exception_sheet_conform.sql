SELECT
    sheet_id, row_ord,
    (cells[place['so']]).$cell.$repaired AS so,
    (cells[place['customer']]).$cell.$repaired.$key AS customer,
    (cells[place['comment_om']]).$cell AS comment_om
FROM sheet_rows
JOIN sheet_fields USING (sheet_id)
WHERE kind = 'Exception' AND so <> '' AND customer <> ''
