"""DuckDB SQL equivalents of the queries in `streams`, after all input has been processed."""

from pairsim.plans.common_sql import (
    IS_COMPLETE,
    MEMBER_SCORES,
    OVERLAP_SCORE,
    STEP_EXAMPLES,
    finite_or_null,
    pearson,
    round_score,
)
from pairsim.plans.evaluation_sql import LEADERBOARD

STREAM_SCORE_PAIRS = f"""
SELECT pair_no, id, {OVERLAP_SCORE} AS prediction, {round_score("prediction")} AS target
FROM sentence_pairs WHERE {IS_COMPLETE}
"""

STREAM_LIVE_LEADERBOARD = (
    f"SELECT model, n, l1, pearson, place FROM ({LEADERBOARD}) WHERE board = 'public'"
)

STREAM_EPOCH_METRICS = f"""
WITH {STEP_EXAMPLES}
SELECT run_id, stage, epoch, count(DISTINCT step_no) AS n_batches, count(prediction) AS n,
    avg(abs(prediction - label)) AS l1, {pearson("centred")} AS pearson, max(logged_at) AS last_logged_at
FROM examples GROUP BY ALL
"""

STREAM_ENSEMBLE = f"""
WITH {MEMBER_SCORES}
SELECT pair_no, weighted_mean AS prediction, {round_score("weighted_mean")} AS target, as_of
FROM blended WHERE complete
"""

STREAM_PREDICTION_MONITOR = f"""
WITH logged AS (
    SELECT DISTINCT prediction_no, model, make_timestamp(epoch_us(scored_at))::DATE AS scored_day,
        {finite_or_null("prediction")}::DOUBLE AS score
    FROM model_predictions
)
SELECT model, scored_day, count(*) AS n, count(*) - count(score) AS not_finite,
    count(*) FILTER (score < 0 OR score > 5) AS off_scale, avg(score) AS mean_prediction,
    min(score) AS lowest, max(score) AS highest
FROM logged GROUP BY ALL
"""
