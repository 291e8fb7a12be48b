-- Every pair of documents with a common shingle is compared, and links are followed to their end.
WITH RECURSIVE
split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= length
),
sets AS (
    SELECT doc_id, count(shingle) AS size, string_agg(shingle, chr(10) ORDER BY shingle) AS content
    FROM documents LEFT JOIN shingled USING (doc_id)
    GROUP BY doc_id
),
held AS (SELECT doc_id, size, shingle FROM shingled JOIN sets USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT
    doc_id,
    size AS n_shingles,
    component_id,
    if(size = 0, doc_id, min(doc_id) OVER (PARTITION BY content)) AS original_id
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
