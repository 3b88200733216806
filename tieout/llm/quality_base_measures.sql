-- The base measures of `quality_verdicts`, in DuckDB's SQL.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split
), windows AS (
    SELECT doc_id, start, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text
               || ' ' || lead(word, 3) OVER in_text || ' ' || lead(word, 4) OVER in_text AS run
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY start) QUALIFY run IS NOT NULL
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
