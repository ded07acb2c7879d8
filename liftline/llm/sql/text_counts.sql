-- Per document, the counts on which a text can fail outright. DuckDB dialect.
WITH split AS (
    SELECT doc_id, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
windows AS (
    SELECT doc_id, unnest(
        [{'first': i, 'phrase': array_to_string(words[i:i + 4], ' ')} FOR i IN range(1, len(words) - 3)],
        recursive := true
    )
    FROM split
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(first, first + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
