"""Blend the predictions of multiple models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import LABELLED_SPLITS
from pairsim.functions.numbers import is_finite
from pairsim.functions.stats import correlation, mean_absolute_error
from pairsim.guards import collect_bounded
from pairsim.operators.pairs import filter_labelled
from pairsim.operators.predictions import MAX_MODELS, pivot_scores

Weights = Mapping[str, float]


def get_member_weights(model_cards_df: DataFrame) -> dict[str, float]:
    """Return the weight of each registered model whose weight is finite and positive, sorted by model name."""
    members_df = model_cards_df.filter(
        is_finite("weight") & (F.col("weight") > 0)
    ).select("model", "weight")
    return dict(
        sorted(
            zip(
                *collect_bounded(members_df, MAX_MODELS, "the ensemble")
                .to_pydict()
                .values()
            )
        )
    )


def blend(weights: Sequence[float], scores_col: str = "scores") -> Column:
    """Return the weighted mean of the `scores_col` array, renormalising the weights over its non-null scores."""
    # Scaling by a power of two is exact and prevents overflow with very large weights.
    exponent = math.frexp(max(weights, default=1.0))[1]
    terms = [
        (f"{scores_col}[{i}]", f"{math.ldexp(weight, -exponent)!r}D")
        for i, weight in enumerate(weights)
        if weight
    ]
    weighted_sum = " + ".join(
        ["0D", *(f"coalesce({score} * {weight}, 0D)" for score, weight in terms)]
    )
    total_weight = " + ".join(
        ["0D", *(f"if({score} IS NULL, 0D, {weight})" for score, weight in terms)]
    )
    return F.expr(f"try_divide({weighted_sum}, {total_weight})")


def all_scores_present() -> Column:
    return F.forall("scores", F.isnotnull)


def ensemble(log_df: DataFrame, weights: Weights) -> DataFrame:
    """Blend the members' latest predictions for each pair logged by at least one member.

    Columns: pair_no, n_models, plain_mean, weighted_mean, lowest, highest, as_of and missing (the names of
    the members without a prediction).
    """
    min_score = F.array_min("scores")
    max_score = F.array_max("scores")
    means = {
        "plain_mean": blend([1.0] * len(weights)),
        "weighted_mean": blend(list(weights.values())),
    }
    model_names = F.lit(list(weights)).cast("array<string>")
    missing_models = F.filter(
        model_names, lambda _, index: F.isnull(F.get("scores", index))
    )
    return pivot_scores(log_df, list(weights)).select(
        "pair_no",
        (len(weights) - F.array_size(missing_models)).cast("long").alias("n_models"),
        *[
            F.least(F.greatest(mean, min_score), max_score).alias(name)
            for name, mean in means.items()
        ],
        min_score.alias("lowest"),
        max_score.alias("highest"),
        "as_of",
        missing_models.alias("missing"),
    )


def blend_calibrated_scores(scores_df: DataFrame, weights: Weights) -> DataFrame:
    """Blend the members' raw and calibrated scores from rows of model, pair_no, split, prediction and calibrated.

    Columns: pair_no, split, n_models, raw_mean and calibrated_mean. Both means use the same members.
    """

    def pivot_by_model(name: str) -> Column:
        values = [
            F.max(F.when(F.col("model") == model, F.col(name))) for model in weights
        ]
        return F.array(*values).cast("array<double>").alias(name)

    mean_aliases = {"prediction": "raw_mean", "calibrated": "calibrated_mean"}
    pivoted_df = scores_df.groupBy("pair_no", "split").agg(
        F.count("*").alias("n_models"), *map(pivot_by_model, mean_aliases)
    )
    blend_exprs = [
        blend(list(weights.values()), source_col).alias(name)
        for source_col, name in mean_aliases.items()
    ]
    return pivoted_df.select("pair_no", "split", "n_models", *blend_exprs)


def evaluate_calibration(blended_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Compute loss and correlation per labelled split for both means from `blend_calibrated_scores`."""
    metric_exprs = [
        metric_fn(f"{variant}_mean").alias(f"{variant}_{name}")
        for name, metric_fn in (("l1", mean_absolute_error), ("pearson", correlation))
        for variant in ("raw", "calibrated")
    ]
    labelled_df = blended_df.join(
        filter_labelled(pairs_df, *LABELLED_SPLITS).select("pair_no", "label"),
        "pair_no",
    )
    return labelled_df.groupBy("split").agg(F.count("*").alias("n"), *metric_exprs)


def get_labelled_scores(
    log_df: DataFrame, models: Sequence[str], pairs_df: DataFrame, *splits: str
) -> DataFrame:
    """Return `split`, `label` and `scores` for the labelled pairs that have a current prediction from every model."""
    complete_df = pivot_scores(log_df, models).filter(all_scores_present())
    return complete_df.join(filter_labelled(pairs_df, *splits), "pair_no").select(
        "split", "label", "scores"
    )


def evaluate_ablation(
    log_df: DataFrame, weights: Weights, pairs_df: DataFrame, split: str = "dev"
) -> DataFrame:
    """Compute loss and correlation for the full ensemble and each leave-one-out variant in a single pass."""

    def evaluate_without(excluded_model: str | None) -> Column:
        prediction = blend(
            [
                0.0 if model == excluded_model else weight
                for model, weight in weights.items()
            ]
        )
        return F.struct(
            F.lit(excluded_model).cast("string").alias("left_out"),
            mean_absolute_error(prediction).alias("l1"),
            correlation(prediction).alias("pearson"),
        )

    trials = F.array(*[evaluate_without(model) for model in (None, *weights)])
    return (
        get_labelled_scores(log_df, list(weights), pairs_df, split)
        .agg(F.count("*").alias("n"), trials.alias("trials"))
        .select("n", F.col("trials")[0].alias("full"), F.inline("trials"))
        .filter("n > 0 AND left_out IS NOT NULL")
        .selectExpr(
            "left_out",
            "n",
            "full.l1 AS full_l1",
            "full.pearson AS full_pearson",
            "l1 AS l1_without",
            "pearson AS pearson_without",
        )
    )
