WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND words <> []),
stretches AS (
    SELECT is_item, id, text_no, width,
           unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hit_words AS (
    SELECT d.text_no, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word_no
    FROM stretches d JOIN stretches i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
),
hits AS (
    SELECT text_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
