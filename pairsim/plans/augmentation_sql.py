"""DuckDB reference SQL for the translation queries in `augmentation`."""

import string

from pairsim.plans.common_sql import finite_or_null, has_words, jaccard, position, words

_TRANSLATIONS = f"""
answers AS (
    SELECT * FROM translations WHERE {has_words("translation")}
    QUALIFY {position("translation_no DESC", by="from_lang, to_lang, text")} = 0
),
trips AS (
    SELECT a.text AS sentence, a.to_lang AS pivot_lang, a.translation AS pivot_text, b.translation AS trip
    FROM answers a
    LEFT JOIN answers b ON b.from_lang = a.to_lang AND b.to_lang = 'ko' AND b.text = a.translation
    WHERE a.from_lang = 'ko' AND {has_words("a.text")}
),
uses AS (
    SELECT * FROM (SELECT unnest([sentence_1, sentence_2]) AS sentence FROM sentence_pairs WHERE split = 'train')
    WHERE {has_words("sentence")}
)"""

BACK_TRANSLATE = f"""
WITH {_TRANSLATIONS},
wanted AS (SELECT *, unnest(['en', 'ja']) AS pivot_lang FROM sentence_pairs WHERE split = 'train')
SELECT pair_no, p.pivot_lang, coalesce(a.trip, p.sentence_1) AS sentence_1,
    coalesce(b.trip, p.sentence_2) AS sentence_2, {finite_or_null("label")} AS label,
    list_count([a.trip, b.trip])::INT AS n_translated,
    coalesce(a.trip <> p.sentence_1 OR b.trip <> p.sentence_2, false) AS changed
FROM wanted p
LEFT JOIN trips a ON a.pivot_lang = p.pivot_lang AND a.sentence = p.sentence_1
LEFT JOIN trips b ON b.pivot_lang = p.pivot_lang AND b.sentence = p.sentence_2
"""

TRANSLATION_BACKLOG = f"""
WITH {_TRANSLATIONS},
stuck AS (
    SELECT if(pivot_text IS NULL, 'ko', 'en') AS from_lang, if(pivot_text IS NULL, 'en', 'ko') AS to_lang,
        coalesce(pivot_text, sentence) AS text, count(*) AS waiting
    FROM uses LEFT JOIN (FROM trips WHERE pivot_lang = 'en') USING (sentence) WHERE trip IS NULL GROUP BY ALL
)
SELECT from_lang, to_lang, text, waiting, count(DISTINCT translation_no) AS failed_calls
FROM stuck LEFT JOIN translations USING (from_lang, to_lang, text) GROUP BY ALL
"""

COMPARE_PIVOTS = f"""
WITH {_TRANSLATIONS},
wanted AS (
    SELECT * FROM (SELECT unnest(['en', 'ja']) AS pivot_lang) LEFT JOIN (SELECT DISTINCT * FROM uses) ON true
),
measured AS (
    SELECT *, {jaccard(words("sentence"), words("trip"))} AS overlap
    FROM wanted LEFT JOIN trips USING (sentence, pivot_lang)
)
SELECT pivot_lang, count(sentence) AS n_sentences, count(pivot_text) - count(trip) AS forward_only,
    count(trip) AS round_trips, count(*) FILTER ({words("sentence")} = {words("trip")}) AS unchanged,
    count(*) FILTER (overlap < 0.2) AS drifted, avg(overlap) AS mean_overlap
FROM measured GROUP BY pivot_lang
"""


def _reverse_words(text: str) -> str:
    return f"array_to_string(list_reverse({words(text)}), ' ')"


BACK_TRANSLATION_JOB = f"""
WITH {_TRANSLATIONS},
outward AS (
    SELECT sentence, coalesce(translation, {_reverse_words("sentence")}) AS pivot_text,
        translation IS NOT NULL AS forward_stored
    FROM (SELECT DISTINCT * FROM uses)
    LEFT JOIN answers ON from_lang = 'ko' AND to_lang = 'en' AND text = sentence
)
SELECT sentence, pivot_text,
    coalesce(
        translation,
        translate({_reverse_words("pivot_text")}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')
    ) AS paraphrase,
    forward_stored, translation IS NOT NULL AS backward_stored
FROM outward LEFT JOIN answers ON from_lang = 'en' AND to_lang = 'ko' AND text = pivot_text
"""
