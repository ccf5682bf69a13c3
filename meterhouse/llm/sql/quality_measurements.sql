WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM worded
), passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS passage
    FROM places QUALIFY place + 7 <= n
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) AS r(step)
    GROUP BY doc_id
), lined AS (
    SELECT *, [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(repeated.n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
