SELECT * EXCLUDE (recency)
FROM conformed_files
WHERE recency = 1
