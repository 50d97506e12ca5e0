WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, text_no, list_distinct([
        array_to_string(words[i + 1:i + 5], ' ')
        FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM texts
),
postings AS (SELECT text_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.text_no AS a, b.text_no AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.text_no, b.text_no, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT text_no, doc_id AS reached_id FROM sets
    UNION
    SELECT b, reached_id FROM reached JOIN links ON text_no = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT text_no, min(reached_id) AS component_id FROM reached GROUP BY text_no)
USING (text_no)
