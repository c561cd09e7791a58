"""Filters, features and summary statistics for sentence pairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsim.defaults import BATCH_SIZE, LABELLED_SPLITS, MAX_SCORE, TEXT_COLUMNS
from pairsim.functions.features import OVERLAP_FEATURES
from pairsim.functions.numbers import div, finite_or_null, is_finite
from pairsim.functions.text import has_words

# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def is_complete() -> Column:
    """Check that both sentences are non-null. Empty strings count as present."""
    return F.isnotnull("sentence_1") & F.isnotnull("sentence_2")


def valid_label() -> Column:
    """Return the label if it is finite and outside the predict split, otherwise null."""
    return F.when(F.col("split") != "predict", finite_or_null("label"))


def filter_splits(pairs: DataFrame, *splits: str) -> DataFrame:
    return pairs.filter(F.col("split").isin(*splits))


def complete(pairs: DataFrame) -> DataFrame:
    return pairs.filter(is_complete())


def filter_labelled(pairs: DataFrame, *splits: str) -> DataFrame:
    """Return pairs in the given splits that have a finite label, regardless of their text."""
    return filter_splits(pairs, *splits).filter(is_finite("label"))


def usable(pairs: DataFrame, *splits: str) -> DataFrame:
    """Return complete pairs with a finite label in the given splits, for training or evaluation."""
    return complete(filter_labelled(pairs, *splits))


def held_out(pairs: DataFrame) -> DataFrame:
    """Return complete pairs outside the train split, whether labelled or not."""
    return complete(pairs.filter(F.col("split") != "train"))


def explode_sentences(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per occurrence of a non-blank `sentence` in either text column."""
    return pairs.select(
        *keep, F.explode(F.array(*TEXT_COLUMNS)).alias("sentence")
    ).filter(has_words("sentence"))


def pair_features(
    pairs: DataFrame, features: Mapping[str, str] = OVERLAP_FEATURES
) -> DataFrame:
    """Add one numeric column for each `name: SQL expression` in `features`."""
    return pairs.withColumns({name: F.expr(sql) for name, sql in features.items()})


def split_counts(pairs: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Count rows, examples, labelled examples and batches per split."""
    counts = pairs.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_complete()).alias("n_examples"),
        F.count(F.when(is_complete(), valid_label())).alias("n_labelled"),
    )
    n_examples = F.col("n_examples")
    last_batch_size = F.when(
        n_examples > 0, (n_examples - 1) % batch_size + 1
    ).otherwise(0)
    return counts.withColumns(
        {
            "n_batches": div(n_examples + (batch_size - 1), batch_size),
            "last_batch": last_batch_size.cast("int"),
        }
    )


def label_distribution(pairs: DataFrame, max_score: float = MAX_SCORE) -> DataFrame:
    """Count pairs per labelled split and integer label band, with extra bands for missing and out-of-range labels."""
    label = finite_or_null("label")
    band = (
        F.when(F.isnull(label), "missing")
        .when(label < 0, "below")
        .when(label > max_score, "above")
        .otherwise(F.floor(label).cast("string"))
    )
    histogram = (
        filter_splits(pairs, *LABELLED_SPLITS)
        .groupBy("split", band.alias("band"))
        .agg(F.count("*").alias("n"), F.avg(label).alias("mean_label"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("split"))
    return histogram.select("split", "band", "n", share.alias("share"), "mean_label")


def estimate_distinct_sentences(pairs: DataFrame) -> DataFrame:
    """Return sentence counts and HyperLogLog distinct-count estimates, per split and for 'all'.

    Only sketches are shuffled. The overall estimate merges the per-split sketches to avoid a second pass.
    """
    sketches = (
        explode_sentences(pairs, keep=["split"])
        .groupBy("split")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("sentence", SKETCH_PRECISION).alias("sketch"),
        )
    )
    total = sketches.agg(
        F.lit("all"), F.coalesce(F.sum("n"), F.lit(0)), F.hll_union_agg("sketch")
    )
    return sketches.union(total).select(
        "split",
        F.col("n").alias("n_sentences"),
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )
