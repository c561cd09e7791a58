"""DuckDB reference SQL for the queries in `ensembles`."""

from pairsim.plans.common_sql import (
    COMPLETE_RUNS,
    LATEST_PREDICTIONS,
    MEMBER_SCORES,
    PREDICT_PAIRS,
    TEMPLATE_ROWS,
    finite_or_null,
    pearson,
    round_score,
)

UPSERT_PREDICTIONS = f"""
WITH {LATEST_PREDICTIONS}
SELECT model, pair_no, prediction_no, scored_at, {finite_or_null("prediction")} AS prediction FROM newest
"""

PREDICTION_COVERAGE = f"""
WITH {LATEST_PREDICTIONS},
expected AS (SELECT pair_no FROM sentence_pairs WHERE split <> 'train'),
logged AS (
    SELECT model, pair_no, count(*) AS n_rows, count(DISTINCT prediction_no) AS n_versions,
        pair_no IN (FROM expected) AS is_expected
    FROM model_predictions GROUP BY model, pair_no
)
SELECT model, count(n_params) > 0 AS has_card, count(prediction) FILTER (is_expected) AS covered,
    count(*) FILTER (is_expected AND prediction IS NULL) AS unusable,
    (SELECT count(*) FROM expected) - count(*) FILTER (is_expected) AS absent,
    count(*) FILTER (NOT is_expected) AS unexpected, count(*) FILTER (n_versions > 1) AS rescored,
    coalesce(sum(n_rows - n_versions), 0)::BIGINT AS repeated_rows
FROM (SELECT * FROM logged LEFT JOIN scores USING (model, pair_no) FULL JOIN model_cards USING (model))
GROUP BY model
"""

MODEL_AGREEMENT = f"""
WITH {LATEST_PREDICTIONS}
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n,
    {pearson("a.prediction", "b.prediction")} AS pearson,
    avg(abs(a.prediction - b.prediction)) AS mean_gap, max(abs(a.prediction - b.prediction)) AS max_gap
FROM scores a JOIN scores b ON a.pair_no = b.pair_no AND a.model < b.model GROUP BY ALL
"""

# Isotonic regression via the max-min formula: a score's fitted value (`level`) is the maximum over interval starts
# at or below it of the minimum mean label over interval ends at or above it.
_CALIBRATED = """
known AS (SELECT model, pair_no, split, label, prediction FROM scores JOIN sentence_pairs USING (pair_no)),
points AS (
    SELECT model, prediction AS score, sum(label) AS total, count(*) AS n FROM known
    WHERE split = 'dev' AND isfinite(label) GROUP BY ALL
),
stretches AS (
    SELECT model, a.score AS low, b.score, sum(b.total) OVER rising / sum(b.n) OVER rising AS mean
    FROM points a JOIN points b USING (model) WHERE a.score <= b.score
    WINDOW rising AS (PARTITION BY model, a.score ORDER BY b.score)
),
levels AS (
    SELECT model, score, max(least_mean) AS level
    FROM (SELECT *, min(mean) OVER (PARTITION BY model, low ORDER BY score DESC) AS least_mean FROM stretches)
    GROUP BY ALL
),
mapped AS (
    SELECT k.model, pair_no, split, prediction, (prediction - a.score) / nullif(b.score - a.score, 0) AS share,
        coalesce(a.level + (b.level - a.level) * share, a.level, b.level) AS calibrated
    FROM known k
    ASOF LEFT JOIN levels a ON k.model = a.model AND prediction >= a.score
    ASOF LEFT JOIN levels b ON k.model = b.model AND prediction <= b.score
    WHERE k.model IN (SELECT model FROM points)
)"""

CALIBRATE_SCORES = f"""
WITH {LATEST_PREDICTIONS}, {_CALIBRATED}
SELECT model, pair_no, split, prediction::FLOAT AS prediction, calibrated FROM mapped
"""

CALIBRATED_ENSEMBLE = f"""
WITH {MEMBER_SCORES}, {_CALIBRATED}
SELECT pair_no, split, count(*) AS n_models, sum(weight * prediction) / sum(weight) AS raw_mean,
    sum(weight * calibrated) / sum(weight) AS calibrated_mean
FROM mapped JOIN members USING (model) GROUP BY pair_no, split
"""

ENSEMBLE_MEAN = f"""
WITH {MEMBER_SCORES}
SELECT pair_no, plain_mean, weighted_mean, lowest, highest FROM blended WHERE complete
"""

ENSEMBLE_SUBMISSION = f"""
WITH {MEMBER_SCORES}, {TEMPLATE_ROWS}, {PREDICT_PAIRS}
SELECT slot_no, id, pair_no, coalesce(n_models, 0) AS n_models, {round_score("weighted_mean")} AS target
FROM slots JOIN predict_pairs USING (row_idx) LEFT JOIN blended USING (pair_no)
"""

ENSEMBLE_RUNS_BY_POSITION = f"""
WITH {COMPLETE_RUNS}, {TEMPLATE_ROWS}
SELECT slot_no, id, count(prediction) AS n_runs, {round_score("avg(prediction)")} AS target
FROM slots LEFT JOIN run_scores USING (row_idx) GROUP BY slot_no, id
"""

ENSEMBLE_ABLATION = f"""
WITH {MEMBER_SCORES},
trials AS (
    SELECT m.model AS left_out, label, weighted_mean,
        (
            SELECT sum(weight * prediction) / sum(weight) FROM scores s JOIN members USING (model)
            WHERE s.pair_no = b.pair_no AND s.model <> m.model
        ) AS reduced
    FROM members m, blended b JOIN sentence_pairs USING (pair_no)
    WHERE complete AND split = 'dev' AND isfinite(label)
)
SELECT left_out, count(*) AS n, avg(abs(weighted_mean - label)) AS full_l1,
    {pearson("weighted_mean")} AS full_pearson, avg(abs(reduced - label)) AS l1_without,
    {pearson("reduced")} AS pearson_without
FROM trials GROUP BY left_out
"""
