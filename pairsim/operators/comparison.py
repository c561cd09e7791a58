"""Evaluate the models in the prediction log against the labels and against each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsim.defaults import MAX_SCORE, TEXT_COLUMNS
from pairsim.functions.stats import absolute_error, correlation, mean_absolute_error
from pairsim.operators.metrics import (
    model_ranking_order,
    aggregate_epoch_metrics,
    evaluate,
    compute_moments,
    compute_quantiles,
)
from pairsim.operators.ordering import (
    sequence_order,
    value_order,
    with_mean_ranks,
    with_row_index,
)
from pairsim.operators.pairs import filter_labelled
from pairsim.operators.predictions import (
    get_latest_predictions,
    get_labelled_predictions,
)
from pairsim.operators.selection import replicate_rows, top_k, union_all
from pairsim.sources.scratch import materialize

# Errors within this tolerance of each other count as a tie.
TIE_TOLERANCE = 1e-6

# Entry order must match Spark's grouping ids.
GRAINS = {
    "source_band": ["source", "band"],
    "source": ["source"],
    "band": ["band"],
    "all": [],
}


def rank_models(
    scored_df: DataFrame,
    expected_df: DataFrame,
    group_col: str,
    allow_ties: bool = False,
) -> DataFrame:
    """Evaluate and rank the models per `group_col`, counting the pairs in `expected_df` that each did not score."""
    metrics_df = evaluate(scored_df, ["model", group_col]).join(
        expected_df.groupBy(group_col).count(), group_col
    )
    rank_window = Window.partitionBy(group_col).orderBy(
        *model_ranking_order(), *([] if allow_ties else ["model"])
    )
    n_missing = F.col("count") - F.col("n")
    return metrics_df.select(
        "model",
        group_col,
        "n",
        n_missing.alias("missing"),
        "l1",
        "pearson",
        F.rank().over(rank_window).alias("place"),
    )


def compare_models(
    log_df: DataFrame, pairs_df: DataFrame, splits: Sequence[str] = ("dev", "test")
) -> DataFrame:
    """Rank the models on each split using their unrounded predictions. Tied models share a rank."""
    return rank_models(
        get_labelled_predictions(log_df, pairs_df, *splits),
        filter_labelled(pairs_df, *splits),
        "split",
        True,
    )


def _join_model_pairs(scores_df: DataFrame, order_by: str) -> DataFrame:
    """Self-join the scores on `pair_no` as `a` and `b`, keeping rows where `a` precedes `b` in `order_by`."""
    return (
        scores_df.alias("a")
        .join(scores_df.alias("b"), "pair_no")
        .filter(F.col(f"a.{order_by}") < F.col(f"b.{order_by}"))
    )


def model_agreement(log_df: DataFrame) -> DataFrame:
    """Measure prediction agreement for every pair of models. Less correlated models make a better ensemble."""
    abs_diff = absolute_error("a.prediction", "b.prediction")
    return (
        _join_model_pairs(get_latest_predictions(log_df), "model")
        .groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
        .agg(
            F.count("*").alias("n"),
            correlation("a.prediction", "b.prediction").alias("pearson"),
            F.avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )


def scale_up_gains(
    log_df: DataFrame,
    model_cards_df: DataFrame,
    pairs_df: DataFrame,
    split: str = "dev",
) -> DataFrame:
    """Compare each model with every smaller model on the pairs that both scored."""
    predictions_df = get_labelled_predictions(log_df, pairs_df, split).join(
        model_cards_df, "model"
    )
    scores_df = materialize(
        predictions_df.select("model", "n_params", "pair_no", "prediction", "label"),
        "scores",
    )
    smaller_cols = ("a.prediction", "a.label")
    larger_cols = ("b.prediction", "b.label")
    gain = absolute_error(*smaller_cols) - absolute_error(*larger_cols)
    size_diff = F.col("b.n_params") - F.col("a.n_params")
    return (
        _join_model_pairs(scores_df, "n_params")
        .groupBy(
            F.col("a.model").alias("smaller"),
            F.col("b.model").alias("larger"),
            size_diff.alias("size_step"),
        )
        .agg(
            F.count("*").alias("n"),
            mean_absolute_error(*smaller_cols).alias("smaller_l1"),
            mean_absolute_error(*larger_cols).alias("larger_l1"),
            correlation(*smaller_cols).alias("smaller_pearson"),
            correlation(*larger_cols).alias("larger_pearson"),
            F.count_if(gain > TIE_TOLERANCE).alias("wins"),
            F.count_if(gain < -TIE_TOLERANCE).alias("losses"),
        )
    )


def error_slices(scored_df: DataFrame, max_score: float = MAX_SCORE) -> DataFrame:
    """Compute each model's error by text source and label band, with subtotals and a total, in one aggregation."""
    band = F.floor(F.least(F.greatest("label", F.lit(0.0)), F.lit(max_score - 1))).cast(
        "int"
    )
    slices = scored_df.withColumn("band", band).groupingSets(
        [["model", *columns] for columns in GRAINS.values()], "model", "source", "band"
    )
    return slices.agg(
        F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
        F.count("*").alias("n"),
        mean_absolute_error().alias("l1"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
        correlation().alias("pearson"),
    ).select(
        "model",
        "grain",
        "source",
        "band",
        "n",
        "l1",
        "mean_prediction",
        "mean_label",
        "pearson",
    )


def worst_errors(scored_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` pairs with the largest absolute error for each model."""
    top_errors_df = top_k(
        scored_df.withColumn("abs_error", absolute_error()),
        ["model"],
        [F.desc("abs_error"), "pair_no"],
        k,
    )
    return top_errors_df.select(
        "model", "place", "pair_no", *TEXT_COLUMNS, "label", "prediction", "abs_error"
    )


def compute_error_quantiles(
    scored_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    return compute_quantiles(
        scored_df.withColumn("abs_error", absolute_error()),
        "abs_error",
        percentiles,
        ["model", "split"],
    )


def batch_pearson_gap(
    scored_df: DataFrame, batch_sizes: Sequence[int] = (16, 64)
) -> DataFrame:
    """Compare each model's batch-averaged correlation, in file order and label order, with its overall correlation."""
    scored_df = materialize(
        scored_df.select("model", "pair_no", "prediction", "label"), "scored"
    )
    orders = {
        "file": sequence_order("pair_no"),
        "label": value_order("label", "pair_no"),
    }
    indexed_df = union_all(
        with_row_index(scored_df, order, by=["model"]).withColumn(
            "row_order", F.lit(name)
        )
        for name, order in orders.items()
    )
    batched_df = replicate_rows(indexed_df, "batch_size", batch_sizes).withColumn(
        "batch_id", F.expr("row_idx DIV batch_size")
    )
    group_cols = ["model", "row_order", "batch_size"]
    return aggregate_epoch_metrics(
        compute_moments(batched_df, [*group_cols, "batch_id"]), group_cols
    ).select(
        *group_cols, "n_batches", "undefined_batches", "pearson_batch_mean", "pearson"
    )


def rank_correlation(
    scored_df: DataFrame, by: Sequence[str] = ("model", "split")
) -> DataFrame:
    """Compute the Spearman correlation between prediction and label for each group."""
    scored_df = materialize(
        scored_df.select(*by, "pair_no", "prediction", "label"), "scored"
    )
    ranked_df = with_mean_ranks(
        scored_df, {"predicted_rank": "prediction", "true_rank": "label"}, by, "pair_no"
    )
    return ranked_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        correlation("predicted_rank", "true_rank").alias("spearman"),
    )
