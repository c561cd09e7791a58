"""Loss and correlation between a `prediction` column and a `label` column, overall or per batch."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsim.defaults import BATCH_SIZE
from pairsim.functions.numbers import round_metric, div
from pairsim.functions.stats import (
    absolute_error,
    correlation,
    correlation_from_moments,
    mean_absolute_error,
    precise,
)
from pairsim.guards import require_positive
from pairsim.operators.ordering import BlockOrder, with_row_index

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

MAX_BROADCAST_GROUPS = 1_000_000

# Aggregates that `compute_moments` applies to the prediction (x) and the label (y).
MIN_MAX_AGGREGATES = {"low": F.min, "high": F.max}
COLUMN_AGGREGATES = {
    "mean": F.avg,
    "variance": partial(precise, F.var_pop),
    **MIN_MAX_AGGREGATES,
}

MOMENTS_SCHEMA = (
    "n BIGINT, l1 DOUBLE, covariance DOUBLE, "
    "x_mean DOUBLE, x_variance DOUBLE, x_low DOUBLE, x_high DOUBLE, "
    "y_mean DOUBLE, y_variance DOUBLE, y_low DOUBLE, y_high DOUBLE, pearson DOUBLE"
)


def l1_loss(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean absolute error of each group as `l1`."""
    return scored_df.groupBy(*by).agg(mean_absolute_error().alias("l1"))


def pearson(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Pearson correlation of each group; null if either column is constant."""
    return scored_df.groupBy(*by).agg(precise(correlation).alias("pearson"))


def evaluate(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `l1` and `pearson` for each group, over the rows that have both a prediction and a label."""
    return scored_df.groupBy(*by).agg(
        F.count(absolute_error()).alias("n"),
        mean_absolute_error().alias("l1"),
        precise(correlation).alias("pearson"),
    )


def evaluate_in_batches(batched_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `evaluate` metrics for rows with a `batch_id`, plus the `pearson_batch_mean` of a training log.

    This is the size-weighted mean of the batch correlations. `undefined_batches` counts batches where it is null.
    """
    is_total = F.isnull("batch_id")
    expanded_df = batched_df.withColumn(
        "batch_id", F.explode(F.array("batch_id", F.lit(None)))
    )
    weight = F.when(~is_total & F.isnotnull("pearson"), F.col("n"))
    return (
        evaluate(expanded_df, [*by, "batch_id"])
        .groupBy(*by)
        .agg(
            *[
                F.max(F.when(is_total, F.col(name))).alias(name)
                for name in ("n", "l1", "pearson")
            ],
            (F.sum(weight * F.col("pearson")) / F.sum(weight)).alias(
                "pearson_batch_mean"
            ),
            F.count_if(~is_total & F.isnull("pearson")).alias("undefined_batches"),
        )
    )


def model_ranking_order() -> list[Column]:
    """Return the sort order for evaluated models: highest correlation, then lowest loss."""
    return [round_metric("pearson").desc_nulls_last(), round_metric("l1")]


def compute_moments(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `evaluate` metrics, plus the means, (co)variances and min/max needed to merge groups exactly."""
    x = F.when(F.isnotnull("label"), F.col("prediction").cast("double"))
    y = F.when(F.isnotnull("prediction"), F.col("label").cast("double"))
    moments_df = (
        scored_df.select(*by, x.alias("x"), y.alias("y"))
        .groupBy(*by)
        .agg(
            F.count("x").alias("n"),
            mean_absolute_error("x", "y").alias("l1"),
            precise(lambda x: F.covar_pop(x, "y"), "x").alias("covariance"),
            *[
                agg_fn(axis).alias(f"{axis}_{stat}")
                for axis in "xy"
                for stat, agg_fn in COLUMN_AGGREGATES.items()
            ],
        )
    )
    has_variance = F.expr("x_low < x_high AND y_low < y_high")
    return moments_df.withColumn(
        "pearson",
        correlation_from_moments(
            F.col("covariance"), F.col("x_variance"), F.col("y_variance"), has_variance
        ),
    )


def _merged_correlation() -> Column:
    """Compute correlation from partial moments whose means differ from the overall means by `x_gap` and `y_gap`."""
    return correlation_from_moments(
        F.expr("sum(n * (covariance + x_gap * y_gap))"),
        F.expr("sum(n * (x_variance + x_gap * x_gap))"),
        F.expr("sum(n * (y_variance + y_gap * y_gap))"),
        F.expr("min(x_low) < max(x_high) AND min(y_low) < max(y_high)"),
    )


def merge_moments(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge `compute_moments` results for large subgroups into `n`, `l1` and `pearson`, without the source rows.

    The group means are joined back to the partial aggregates, so a group may have any number of subgroups.
    """
    partials_df = partials_df.filter("n > 0").withColumn("_group", F.struct(*by))
    group_means_df = partials_df.groupBy("_group").agg(
        F.expr("sum(n * x_mean) / sum(n) AS x_centre"),
        F.expr("sum(n * y_mean) / sum(n) AS y_centre"),
    )
    if group_means_df.count() <= MAX_BROADCAST_GROUPS:
        group_means_df = F.broadcast(group_means_df)
    return (
        partials_df.join(group_means_df, "_group")
        .selectExpr("*", "x_mean - x_centre AS x_gap", "y_mean - y_centre AS y_gap")
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(n * l1) / sum(n) AS l1"),
            _merged_correlation().alias("pearson"),
        )
    )


def batch_metrics(
    scored_df: DataFrame,
    order: BlockOrder | str,
    by: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split each group into consecutive batches and compute the moments of each `batch_id`."""
    require_positive(batch_size=batch_size)
    batched_df = with_row_index(scored_df, order, by).withColumn(
        "batch_id", div("row_idx", batch_size)
    )
    return compute_moments(batched_df, [*by, "batch_id"])


def aggregate_epoch_metrics(
    batch_moments_df: DataFrame, by: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-batch `compute_moments` results to one row per group, also summing the columns in `sums`.

    `pearson_batch_mean` is what a training log reports: the size-weighted mean of the batch correlations. It
    depends on batch size and row order. `pearson` is the exact correlation over all examples, derived
    from the within-batch and between-batch (co)variances.
    """
    # Spark has no weighted variance, and sums of squares suffer catastrophic cancellation for a nearly constant model.
    # Merge equal-sized batches first, which needs no weights and leaves one row per group and batch size.
    per_size_df = batch_moments_df.groupBy(*by, F.col("n").alias("_size")).agg(
        F.count("*").alias("n_batches"),
        F.sum("n").alias("n"),
        *[F.sum(name).alias(name) for name in sums],
        *[F.avg(name).alias(name) for name in ("l1", "x_mean", "y_mean")],
        *[
            agg_fn(f"{axis}_{stat}").alias(f"{axis}_{stat}")
            for axis in "xy"
            for stat, agg_fn in MIN_MAX_AGGREGATES.items()
        ],
        (
            F.avg("covariance") + precise(lambda x: F.covar_pop(x, "y_mean"), "x_mean")
        ).alias("covariance"),
        (F.avg("x_variance") + precise(F.var_pop, "x_mean")).alias("x_variance"),
        (F.avg("y_variance") + F.var_pop("y_mean")).alias("y_variance"),
        F.sum("pearson").alias("pearson_sum"),
        F.count("pearson").alias("defined"),
    )
    window = Window.partitionBy(*by)
    group_means = {
        axis: F.expr(f"sum(n * {axis}_mean)").over(window) / F.sum("n").over(window)
        for axis in "xy"
    }
    return (
        per_size_df.withColumns(
            {
                f"{axis}_gap": F.col(f"{axis}_mean") - mean
                for axis, mean in group_means.items()
            }
        )
        .groupBy(*by)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_batches", "n", *sums)
            ],
            F.expr("try_divide(sum(n * l1), sum(n)) AS l1"),
            _merged_correlation().alias("pearson"),
            F.expr(
                "try_divide(sum(_size * pearson_sum), sum(_size * defined)) AS pearson_batch_mean"
            ),
            F.expr("coalesce(sum(n_batches - defined), 0) AS undefined_batches"),
        )
    )


def compute_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    by: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and `pct`, with the exact count `n` and an observed value near that percentile."""
    quantiles = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    aggregated_df = df.groupBy(*by).agg(
        F.count("*").alias("n"), *also, quantiles.alias("_values")
    )
    exploded_df = aggregated_df.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(list(percentiles)), "_values")).alias(
            "pct", value_col
        ),
    )
    return exploded_df.select(
        *by, "pct", *aggregated_df.columns[len(by) : -1], value_col
    )
