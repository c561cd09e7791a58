"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
items AS (SELECT id, words, least(len(words), 10) AS size FROM worded WHERE side = 'item' AND len(words) > 0),
item_windows AS (
    SELECT id, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
),
document_windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM worded, (SELECT DISTINCT size FROM items)
    WHERE side = 'document'
),
hit_words AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(first_word, first_word + size)) AS word_no
    FROM document_windows d JOIN item_windows i USING (run)
),
hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\pZ\x09-\x0D\x1C-\x1F\x85]+') AS words FROM documents
),
shingled AS (
    SELECT doc_id,
        list_distinct([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS runs
    FROM worded
    WHERE len(words) > 0
),
shingles AS (SELECT doc_id, len(runs) AS size, unnest(runs) AS run FROM shingled),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang),
occurrences AS (
    SELECT lang, size,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, range(1, 6) AS sizes(size)
),
counts AS (SELECT lang, size, phrase, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100),
candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM counts
    WHERE NOT EXISTS (
        FROM counts longer
        WHERE longer.lang = counts.lang AND longer.size > counts.size AND longer.f >= counts.f
            AND contains(' ' || longer.phrase || ' ', ' ' || counts.phrase || ' ')
    )
),
cuts AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM candidates c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts
QUALIFY rank <= 2000
"""
