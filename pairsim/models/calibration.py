"""Calibration of each model's scores to the label scale by isotonic regression, which preserves their order.

A calibration map is a table of steps. Each step is constant at `level` from `low` to `high`, then interpolates
linearly to `next_level` at `next_low`. Fitting starts with one step per distinct score, at its mean label, and pools
adjacent violators until the map is monotonic (PAVA; Ayer et al., 1955). The result does not depend on the pooling
order, so tasks pool bounded windows of steps in parallel, and the next pass shifts the windows by half.
"""

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.functions.columns import quote_column_names
from pairsim.functions.numbers import div, is_finite
from pairsim.operators.ordering import distinct_value_order, with_row_index
from pairsim.operators.side_table import MaterializedTable
from pairsim.sources.scratch import materialize

WINDOW_STEPS = 2**18

POOLED_SCHEMA = "model STRING, low DOUBLE, high DOUBLE, level DOUBLE, n_pairs BIGINT"


def _pool(steps: pa.Table) -> pa.Table:
    steps, pools = steps.sort_by("low"), []
    for start, (level, n_pairs) in enumerate(
        zip(steps["level"].to_pylist(), steps["n_pairs"].to_pylist())
    ):
        while pools and pools[-1][1] >= level:
            start, prev_level, prev_n_pairs = pools.pop()
            n_pairs += prev_n_pairs
            level += (prev_level - level) * (prev_n_pairs / n_pairs)
        pools.append((start, level, n_pairs))
    starts, levels, sizes = map(np.array, zip(*pools))
    first_steps = steps.take(starts)
    last_steps = steps.take(np.append(starts[1:], len(steps)) - 1)
    return pa.table(
        dict(
            model=first_steps["model"],
            low=first_steps["low"],
            high=last_steps["high"],
            level=levels,
            n_pairs=sizes,
        )
    )


def _with_step_index(steps: DataFrame) -> DataFrame:
    return with_row_index(
        materialize(steps, "steps"),
        distinct_value_order("low"),
        by=["model"],
        name="step_no",
    )


def fit_calibration(
    labelled_scores: DataFrame, window_steps: int = WINDOW_STEPS
) -> DataFrame:
    """Fit a least-squares calibration map for each `model`. Rows must have a finite `prediction` and `label`.

    Columns: model, step_no, low, high, level, n_pairs, and next_low and next_level, which are null on the last step.
    With noisy labels a window pools to a few hundred steps, so two or three passes suffice for any number of pairs.
    """
    if window_steps < 2:
        raise ValueError(f"a window needs at least 2 steps, not {window_steps}")
    by_score = labelled_scores.groupBy(
        "model", F.col("prediction").cast("double").alias("low")
    )
    points = by_score.agg(F.avg("label").alias("level"), F.count("*").alias("n_pairs"))
    steps = _with_step_index(points.withColumn("high", F.col("low")))
    for shift in cycle([0, window_steps // 2]):
        windows = steps.withColumn(
            "window", div(F.col("step_no") + shift, window_steps)
        ).groupBy("model", "window")
        pooled = _with_step_index(windows.applyInArrow(_pool, POOLED_SCHEMA))
        next_steps = pooled.selectExpr(
            "model", "step_no - 1 AS step_no", "low AS next_low", "level AS next_level"
        )
        steps = materialize(
            pooled.join(next_steps, ["model", "step_no"], "left"), "calibration"
        )
        if steps.filter("level > next_level").isEmpty():
            return steps


def _score_bucket(score: Column) -> Column:
    """Bucket a score by splitting the map's range into `n_steps` buckets, on a log scale to limit skew from outliers."""
    log_score, log_min, log_max = (
        F.signum(x) * F.log1p(F.abs(x))
        for x in (score, F.col("lowest"), F.col("highest"))
    )
    return F.zeroifnull(
        F.floor(F.col("n_steps") * F.try_divide(log_score - log_min, log_max - log_min))
    )


def calibrate(
    scores: DataFrame, steps: DataFrame, row_key: str = "pair_no"
) -> DataFrame:
    """Add a `calibrated` score, keeping only rows with a finite `prediction` and a calibration map for their `model`.

    Scores outside a map's range are clipped to it. No labels are needed. If the maps are small enough to broadcast,
    nothing is shuffled and `scores` may be a stream. Otherwise the join is salted by `row_key` to handle model skew.
    """
    range_aggs = (
        F.min("low").alias("lowest"),
        F.max("high").alias("highest"),
        F.count("*").alias("n_steps"),
    )
    ranges = MaterializedTable(steps.groupBy("model").agg(*range_aggs), "ranges")
    bucket = F.explode(
        F.sequence(
            _score_bucket(F.col("low")), _score_bucket(F.coalesce("next_low", "high"))
        )
    ).alias("cell")
    steps_with_range = ranges.join_to(steps, ["model"], spread_by=["step_no"])
    bucketed_steps = MaterializedTable(
        steps_with_range.select(
            "model", bucket, "low", "high", "level", "next_low", "next_level"
        ),
        "cells",
    )

    row = F.struct(*quote_column_names(scores.columns)).alias("row")
    rows = scores.filter(is_finite("prediction")).select(
        "model", F.col(row_key).alias("key"), row
    )
    clipped = F.least(
        F.greatest(F.col("row.prediction").cast("double"), "lowest"), "highest"
    )
    bucketed_scores = ranges.join_to(rows, ["model"], spread_by=["key"]).withColumns(
        {"at": clipped, "cell": _score_bucket(clipped)}
    )
    return (
        bucketed_steps.join_to(bucketed_scores, ["model", "cell"], spread_by=["key"])
        .filter("low <= at AND (next_low IS NULL OR at < next_low)")
        .withColumn(
            "rise",
            F.expr(
                "if(at > high, (next_level - level) * ((at - high) / (next_low - high)), 0)"
            ),
        )
        .selectExpr("row.*", "level + rise AS calibrated")
    )
