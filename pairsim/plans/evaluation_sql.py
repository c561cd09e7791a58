"""DuckDB SQL equivalents of the queries in `evaluation`."""

from pairsim.plans.common_sql import (
    BATCH_SUMMARY,
    MODEL_RANKING_ORDER,
    BOARDS,
    IS_COMPLETE,
    LATEST_PREDICTIONS,
    LABELLED_PREDICTIONS,
    OVERLAP_SCORE,
    pearson,
    position,
    round_score,
)

_METRICS = f"count(*) AS n, avg(abs(prediction - label)) AS l1, {pearson()} AS pearson"

EVALUATION_JOB = f"""
WITH scored AS (
    SELECT split, label, {OVERLAP_SCORE} AS prediction, {position("pair_no", by="split")} // 16 AS batch_id
    FROM sentence_pairs WHERE split <> 'predict' AND isfinite(label) AND {IS_COMPLETE}
),
batches AS (SELECT split, batch_id, {_METRICS} FROM scored GROUP BY ALL)
SELECT * FROM (SELECT split, {_METRICS} FROM scored GROUP BY split)
JOIN (SELECT split, {BATCH_SUMMARY} FROM batches GROUP BY split) USING (split)
"""

COMPARE_MODELS = f"""
WITH {LABELLED_PREDICTIONS},
results AS (SELECT model, split, {_METRICS} FROM judged GROUP BY ALL),
expected AS (SELECT split, count(*) AS total FROM sentence_pairs WHERE isfinite(label) GROUP BY split)
SELECT model, split, n, total - n AS missing, l1, pearson,
    (rank() OVER (PARTITION BY split ORDER BY {MODEL_RANKING_ORDER}))::INT AS place
FROM results JOIN expected USING (split)
"""

SCALE_UP_GAINS = f"""
WITH {LABELLED_PREDICTIONS},
sized AS (
    SELECT *, abs(prediction - label) AS loss FROM judged JOIN model_cards USING (model) WHERE split = 'dev'
)
SELECT a.model AS smaller, b.model AS larger, b.n_params - a.n_params AS size_step, count(*) AS n,
    avg(a.loss) AS smaller_l1, avg(b.loss) AS larger_l1,
    {pearson("a.prediction", "a.label")} AS smaller_pearson,
    {pearson("b.prediction", "b.label")} AS larger_pearson,
    count(*) FILTER (a.loss - b.loss > 1e-6) AS wins, count(*) FILTER (b.loss - a.loss > 1e-6) AS losses
FROM sized a JOIN sized b ON a.pair_no = b.pair_no AND a.n_params < b.n_params GROUP BY ALL
"""

ERROR_SLICES = f"""
WITH {LABELLED_PREDICTIONS},
banded AS (SELECT *, least(greatest(floor(label), 0), 4)::INT AS band FROM judged WHERE split = 'dev')
SELECT model, ['source_band', 'source', 'band', 'all'][grouping(source, band) + 1] AS grain, source, band,
    count(*) AS n, avg(abs(prediction - label)) AS l1, avg(prediction) AS mean_prediction,
    avg(label) AS mean_label, {pearson()} AS pearson
FROM banded GROUP BY model, CUBE (source, band)
"""

WORST_ERRORS = f"""
WITH {LABELLED_PREDICTIONS}
SELECT model, (1 + {position("abs(prediction - label) DESC, pair_no", by="model")})::INT AS place, pair_no,
    sentence_1, sentence_2, label, prediction, abs(prediction - label) AS abs_error
FROM judged WHERE split = 'dev' QUALIFY place <= 20
"""

BATCH_PEARSON_GAP = f"""
WITH {LABELLED_PREDICTIONS},
dev AS (SELECT * FROM judged WHERE split = 'dev'),
placed AS (
    SELECT *, 'file' AS row_order, {position("pair_no", by="model")} AS row_idx FROM dev
    UNION ALL SELECT *, 'label', {position("label, pair_no", by="model")} FROM dev
),
batches AS (
    SELECT model, row_order, batch_size, row_idx // batch_size, {_METRICS}
    FROM (SELECT *, unnest([16, 64]) AS batch_size FROM placed) GROUP BY ALL
),
reported AS (
    SELECT model, row_order, batch_size, count(*) AS n_batches, {BATCH_SUMMARY} FROM batches GROUP BY ALL
)
SELECT model, row_order, batch_size, n_batches, undefined_batches, pearson_batch_mean, pearson
FROM reported JOIN (SELECT model, {_METRICS} FROM dev GROUP BY model) USING (model)
"""

RANK_CORRELATION = f"""
WITH {LABELLED_PREDICTIONS},
ranked AS (
    SELECT model, split, (rank() OVER by_score + count(*) OVER by_score) / 2 AS x,
        (rank() OVER by_label + count(*) OVER by_label) / 2 AS y
    FROM judged
    WINDOW by_score AS (PARTITION BY model, split ORDER BY prediction),
        by_label AS (PARTITION BY model, split ORDER BY label)
)
SELECT model, split, count(*) AS n, {pearson("x", "y")} AS spearman FROM ranked GROUP BY ALL
"""

PUBLIC_PRIVATE_SPLIT = f"WITH {BOARDS} SELECT pair_no, id, draw_no, board FROM boards"

HOLDOUT_SCORES = f"""
WITH {BOARDS},
scored AS (
    SELECT board, {OVERLAP_SCORE} AS prediction, CASE WHEN {IS_COMPLETE} THEN label END AS label
    FROM boards WHERE isfinite(boards.label)
)
SELECT board, count(prediction) AS n, avg(abs(prediction - label)) AS l1, {pearson()} AS pearson
FROM scored GROUP BY board
"""

LEADERBOARD = f"""
WITH {LATEST_PREDICTIONS}, {BOARDS},
labelled AS (SELECT *, count(*) OVER (PARTITION BY board) AS total FROM boards WHERE isfinite(label)),
submitted AS (SELECT model, pair_no, {round_score("prediction")} AS prediction FROM scores),
results AS (SELECT model, board, total, {_METRICS} FROM submitted JOIN labelled USING (pair_no) GROUP BY ALL)
SELECT model, board, n, total - n AS missing, l1, pearson,
    (1 + {position(MODEL_RANKING_ORDER + ", model", by="board")})::INT AS place
FROM results
"""

LEADERBOARD_SHAKEUP = f"""
WITH standings AS ({LEADERBOARD})
SELECT model, coalesce(a.n, 0) AS public_n, a.pearson AS public_pearson, a.place AS public_place,
    coalesce(b.n, 0) AS private_n, b.pearson AS private_pearson, b.place AS private_place,
    b.pearson - a.pearson AS pearson_change, a.place - b.place AS places_gained
FROM (FROM standings WHERE board = 'public') a FULL JOIN (FROM standings WHERE board = 'private') b USING (model)
"""
