SELECT
    file_id, file_name,
    CASE WHEN starts_with(head, hex('PK')) THEN 'xlsx_zip'
         WHEN starts_with(head, 'D0CF11E0') THEN 'xls_ole'
         WHEN regexp_matches(head, '^(09|0A|0B|0C|0D|20)*' || hex('<')) THEN 'html_or_xml'
         ELSE 'unknown' END AS file_format
FROM (SELECT *, left(hex(file_bytes), 32) AS head FROM workbooks)
