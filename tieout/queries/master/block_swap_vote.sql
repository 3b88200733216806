SELECT
    folder, file_name, modified_at,
    count(*) AS file_rows,
    count(*) FILTER ((orblk_a).$code = 'M') AS m_first,
    count(*) FILTER ((orblk_b).$code = 'M') AS m_second,
    m_second > m_first AS swapped,
    row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_name)::INT AS recency
FROM master_rows
GROUP BY folder, file_name, modified_at
