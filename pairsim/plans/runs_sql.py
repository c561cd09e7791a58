"""DuckDB SQL equivalents of the queries in `runs`."""

from pairsim.plans.common_sql import (
    BATCH_SUMMARY,
    STEP_EXAMPLES,
    finite_or_null,
    pearson,
    position,
)

_METRICS = f"count(prediction) AS n, avg(abs(prediction - label)) AS l1, {pearson('centred')} AS pearson"

UNBATCH_PREDICTIONS = f"""
WITH {STEP_EXAMPLES}
SELECT run_id, stage, epoch, {position("step_no, item", by="run_id, stage, epoch")} AS row_idx, step_no,
    {finite_or_null("logit")} AS prediction, {finite_or_null("target")} AS label
FROM logged
"""

BATCH_METRICS = f"""
WITH {STEP_EXAMPLES},
batches AS (SELECT step_no, run_id, stage, epoch, {_METRICS} FROM examples GROUP BY ALL)
SELECT step_no, run_id, stage, epoch, {position("step_no", by="run_id, stage, epoch")} AS batch_id,
    n::INT AS n, l1, pearson
FROM batches
"""

EPOCH_METRICS = f"""
WITH {STEP_EXAMPLES},
batches AS (SELECT step_no, run_id, stage, epoch, {_METRICS} FROM examples GROUP BY ALL),
reported AS (SELECT run_id, stage, epoch, count(*) AS n_batches, {BATCH_SUMMARY} FROM batches GROUP BY ALL),
whole AS (
    SELECT run_id, stage, epoch, count(*) - count(prediction) AS skipped, {_METRICS} FROM examples GROUP BY ALL
)
SELECT run_id, stage, epoch, n_batches, n, skipped, l1, pearson, pearson_batch_mean, undefined_batches
FROM reported JOIN whole USING (run_id, stage, epoch)
"""

TRAIN_LOSS_CURVE = f"""
WITH {STEP_EXAMPLES},
batches AS (
    SELECT run_id, epoch, step_no, count(*) AS size, count(prediction) AS n,
        sum(abs(prediction - label)) AS loss
    FROM examples WHERE stage = 'train' GROUP BY ALL
)
SELECT run_id, row_number() OVER run - 1 AS global_step, epoch, loss / n AS train_loss,
    sum(loss) OVER recent / sum(n) OVER recent AS smoothed_loss, (sum(size) OVER run)::BIGINT AS examples_seen
FROM batches
WINDOW run AS (PARTITION BY run_id ORDER BY epoch, step_no), recent AS (run ROWS 49 PRECEDING)
"""

RANK_RUNS = f"""
WITH {STEP_EXAMPLES},
dev AS (SELECT run_id, epoch, {_METRICS} FROM examples WHERE stage = 'dev' GROUP BY ALL),
best AS (
    SELECT * FROM dev WHERE pearson IS NOT NULL
    QUALIFY {position("round(pearson, 9) DESC, epoch", by="run_id")} = 0
),
test AS (SELECT run_id, {pearson('centred')} AS test_pearson FROM examples WHERE stage = 'test' GROUP BY ALL)
SELECT run_id, model_name, batch_size, learning_rate, epoch AS best_epoch, pearson AS dev_pearson,
    l1 AS dev_l1, test_pearson, (1 + {position("round(pearson, 9) DESC NULLS LAST, run_id")})::INT AS place
FROM training_runs LEFT JOIN best USING (run_id) LEFT JOIN test USING (run_id)
"""
