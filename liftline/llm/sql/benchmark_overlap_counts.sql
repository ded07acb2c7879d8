-- Per document, the words inside 13-word windows of benchmark items, and which items those are. DuckDB dialect.
WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents
    UNION ALL
    SELECT item_id, text, true FROM benchmark
),
split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT list(DISTINCT least(len(words), 13)) AS widths FROM split WHERE is_item AND len(words) > 0),
sized AS (SELECT *, unnest((FROM widths)) AS width FROM split),
windows AS (
    SELECT id, is_item, width, unnest(
        [{'first': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')} FOR i IN range(1, len(words) - width + 2)],
        recursive := true
    )
    FROM sized
    WHERE NOT is_item OR width = least(len(words), 13)
),
hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.first, found.first + found.width)) AS place
    FROM windows found JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
),
totals AS (SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
