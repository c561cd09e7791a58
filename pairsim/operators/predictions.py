"""Read the prediction log, which may contain rescored pairs, late-arriving rows and duplicates.

A model's current prediction for a pair comes from its latest row. If that value is not finite, the model has
no prediction for the pair, even if an older value was finite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.functions.numbers import finite_or_null
from pairsim.operators.pairs import filter_labelled
from pairsim.operators.selection import get_latest_records

KEY = ["model", "pair_no"]
VERSION_COLUMNS = ["scored_at", "prediction_no"]

# Limit on registered models, since each gets a column. The log may contain any number of unregistered models.
MAX_MODELS = 500


def get_latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest `prediction` per `model` and `pair_no`, omitting those that are not finite."""
    latest = get_latest_records(
        log.select(
            *KEY, *VERSION_COLUMNS, finite_or_null("prediction").alias("prediction")
        ),
        KEY,
        VERSION_COLUMNS,
    )
    return latest.filter(F.isnotnull("prediction")).select(
        *KEY, F.col("prediction").cast("double")
    )


def get_labelled_predictions(
    log: DataFrame, pairs: DataFrame, *splits: str
) -> DataFrame:
    """Join the latest predictions to the pairs in the given splits that have a finite label."""
    return get_latest_predictions(log).join(filter_labelled(pairs, *splits), "pair_no")


def pivot_scores(log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return `pair_no`, `scores` and `as_of` (the latest timestamp) for each pair logged by any of `models`.

    `scores` holds each model's current prediction or null. A single aggregation both deduplicates and
    pivots, so the log is shuffled once and the same code works on a streaming DataFrame.
    """
    versioned = log.filter(F.col("model").isin(*models)).withColumns(
        {
            "version": F.struct(*VERSION_COLUMNS),
            "prediction": finite_or_null("prediction").cast("double"),
        }
    )
    scores = [
        F.max_by("prediction", F.when(F.col("model") == model, F.col("version")))
        for model in models
    ]
    return versioned.groupBy("pair_no").agg(
        F.array(*scores).cast("array<double>").alias("scores"),
        F.max("scored_at").alias("as_of"),
    )


def prediction_coverage(
    log: DataFrame, model_cards: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Report coverage per model, expecting exactly one finite score for each pair outside the train split."""
    expected = pairs.filter(F.col("split") != "train").select(
        "pair_no", F.lit(True).alias("expected")
    )
    version_counts = log.groupBy(
        *KEY,
        *VERSION_COLUMNS,
        F.isnotnull(finite_or_null("prediction")).alias("usable")
    ).count()
    scored = version_counts.groupBy(*KEY).agg(
        F.max_by("usable", F.struct(*VERSION_COLUMNS)).alias("usable"),
        F.count("*").alias("versions"),
        F.sum(F.col("count") - 1).alias("repeats"),
    )
    count_exprs = {
        "covered": F.count_if(F.col("expected") & F.col("usable")),
        "unusable": F.count_if(F.col("expected") & ~F.col("usable")),
        "unexpected": F.count_if(F.isnull("expected")),
        "rescored": F.count_if(F.col("versions") > 1),
        "repeated_rows": F.sum("repeats"),
    }
    n_expected = expected.agg(F.count("*")).scalar()
    return (
        scored.join(expected, "pair_no", "left")
        .groupBy("model")
        .agg(*[count.alias(name) for name, count in count_exprs.items()])
        .join(
            model_cards.select("model", F.lit(True).alias("has_card")), "model", "full"
        )
        .fillna({"has_card": False, **dict.fromkeys(count_exprs, 0)})
        .withColumn("absent", n_expected - F.col("covered") - F.col("unusable"))
        .select(
            "model",
            "has_card",
            "covered",
            "unusable",
            "absent",
            "unexpected",
            "rescored",
            "repeated_rows",
        )
    )
