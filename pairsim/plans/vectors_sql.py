"""DuckDB SQL equivalents of the queries in `vectors`."""

from pairsim.plans.common_sql import (
    OVERLAP_SCORE,
    WORD_PIECES,
    cosine,
    has_words,
    pearson,
    position,
)


def _mean(vectors: str) -> str:
    means = f"[list_avg([v[d]::DOUBLE FOR v IN {vectors}]) FOR d IN generate_series(1, len({vectors}[1]))]"
    return f"CASE WHEN len({vectors}) > 0 THEN {means} END"


_POOLED = f"""
masked AS (SELECT *, list_where(hidden, [m = 1 FOR m IN attention_mask]) AS tokens FROM sentence_states),
pooled_states AS (SELECT *, {_mean("tokens")} AS pooled FROM masked),
current_states AS (SELECT * FROM pooled_states QUALIFY {position("state_no DESC", by="sentence")} = 0)"""

MEAN_POOL = f"WITH {_POOLED} SELECT state_no, len(tokens)::INT AS n_tokens, pooled FROM pooled_states"

POOLED_COSINE_SCORES = f"""
WITH {_POOLED}
SELECT pair_no, split, {cosine("a.pooled", "b.pooled")} AS cosine, 5 * cosine AS prediction
FROM sentence_pairs
JOIN current_states a ON a.sentence = sentence_1 JOIN current_states b ON b.sentence = sentence_2
"""

COMPARE_POOLING = f"""
WITH {_POOLED},
all_ways AS (
    SELECT sentence, unnest(['mean', 'unmasked', 'first']) AS method,
        unnest([pooled, {_mean("hidden")}, hidden[1]::DOUBLE[]]) AS vector
    FROM current_states
),
usable AS (
    SELECT sentence, map(list(method), list(vector)) AS vectors FROM all_ways
    WHERE list_dot_product(vector, vector) > 0 GROUP BY sentence HAVING count(*) = 3
),
sides AS (
    SELECT split, label, unnest(map_keys(a.vectors)) AS method, a.vectors AS u, b.vectors AS v
    FROM sentence_pairs JOIN usable a ON a.sentence = sentence_1 JOIN usable b ON b.sentence = sentence_2
    WHERE split <> 'predict' AND isfinite(label)
),
scored AS (SELECT *, {cosine("u[method]", "v[method]")} AS cosine FROM sides)
SELECT method, split, count(*) AS n, avg(cosine) AS mean_cosine, {pearson("cosine")} AS pearson
FROM scored GROUP BY ALL
"""

SCORE_WITH_TOKEN_MODEL = f"""
WITH RECURSIVE {WORD_PIECES},
sides AS (SELECT pair_no, cls_id, sep_id, unnest([1, 2]) AS side, unnest([ids_1, ids_2]) AS ids FROM tokenized),
embedded AS (
    SELECT pair_no, side, list(embedding) AS vectors
    FROM (SELECT pair_no, side, unnest([cls_id] || ids[:158] || [sep_id]) AS token_id FROM sides)
    JOIN wordpieces USING (token_id) GROUP BY ALL
),
means AS (SELECT pair_no, list({_mean("vectors")}) AS both_sides FROM embedded GROUP BY pair_no)
SELECT pair_no, split, 5 * {cosine("both_sides[1]", "both_sides[2]")} AS prediction
FROM sentence_pairs LEFT JOIN means USING (pair_no)
"""

SUGGEST_QUESTIONS = f"""
WITH candidates AS (
    SELECT sentence_1, sentence_2, {OVERLAP_SCORE} AS score, min(pair_no) AS pair_no FROM sentence_pairs
    WHERE {has_words("sentence_1")} AND {has_words("sentence_2")} AND sentence_1 <> sentence_2
    GROUP BY sentence_1, sentence_2
)
SELECT sentence_1 AS question, (1 + {position("score DESC, pair_no", by="sentence_1")})::INT AS place,
    sentence_2 AS candidate, score, pair_no
FROM candidates QUALIFY place <= 5
"""

EXACT_SIMILAR_SENTENCES = f"""
WITH {_POOLED},
points AS (SELECT state_no, pooled FROM current_states WHERE list_dot_product(pooled, pooled) > 0),
matches AS (
    SELECT a.state_no, b.state_no AS suggested_state_no, {cosine("a.pooled", "b.pooled")} AS cosine
    FROM points a JOIN points b ON a.state_no <> b.state_no
)
SELECT state_no, (1 + {position("round(cosine, 9) DESC, suggested_state_no", by="state_no")})::INT AS place,
    suggested_state_no, cosine
FROM matches QUALIFY place <= 5
"""
