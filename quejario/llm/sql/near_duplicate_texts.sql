WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\p{Z}\t-\r\x1c-\x1f\x85]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(greatest(len(words) - 4, 1)),
                                 lambda i: hash(words[i + 1:i + 5]))) AS shingle
    FROM split
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT overlap.doc_id, other
    FROM overlap JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 5 * common >= 4 * (a.size + b.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
