"""DuckDB SQL equivalents of the queries in `profiles`."""

from pairsim.plans.common_sql import (
    IS_COMPLETE,
    VALID_LABEL,
    finite_or_null,
    jaccard,
    words,
)

SPLIT_COUNTS = f"""
SELECT split, count(*) AS n_rows, count(*) FILTER ({IS_COMPLETE}) AS n_examples,
    count({VALID_LABEL}) FILTER ({IS_COMPLETE}) AS n_labelled, ceil(n_examples / 16)::BIGINT AS n_batches,
    (n_examples - 16 * greatest(n_batches - 1, 0))::INT AS last_batch
FROM sentence_pairs GROUP BY split
"""

LABEL_DISTRIBUTION = f"""
WITH bands AS (
    SELECT split,
        CASE WHEN label IS NULL OR NOT isfinite(label) THEN 'missing' WHEN label < 0 THEN 'below'
            WHEN label > 5 THEN 'above' ELSE floor(label)::INT::VARCHAR END AS band,
        count(*) AS n, avg({finite_or_null("label")}) AS mean_label
    FROM sentence_pairs WHERE split <> 'predict' GROUP BY ALL
)
SELECT split, band, n, n / sum(n) OVER (PARTITION BY split) AS share, mean_label FROM bands
"""

PAIR_FEATURES = f"""
WITH parts AS (
    SELECT *, [sentence_1[i:i + 2] FOR i IN range(1, length(sentence_1) - 1)] AS trigrams_1,
        [sentence_2[i:i + 2] FOR i IN range(1, length(sentence_2) - 1)] AS trigrams_2,
        list_sort([length(sentence_1), length(sentence_2)]) AS lengths
    FROM sentence_pairs WHERE {IS_COMPLETE}
)
SELECT pair_no, {jaccard(words("sentence_1"), words("sentence_2"))} AS word_jaccard,
    {jaccard("trigrams_1", "trigrams_2")} AS trigram_jaccard,
    coalesce(lengths[1] / nullif(lengths[2], 0), 0) AS length_ratio
FROM parts
"""
