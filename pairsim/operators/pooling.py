"""Pool an encoder's token vectors into sentence vectors and use them to score pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import LABELLED_SPLITS, MAX_SCORE
from pairsim.functions.features import cosine
from pairsim.functions.stats import correlation
from pairsim.functions.vectors import count_ones, has_direction, mean_vector
from pairsim.operators.lookup import lookup_join
from pairsim.operators.pairs import filter_labelled
from pairsim.operators.selection import get_latest_records


def mean_pool(
    df: DataFrame, vectors_col: str = "hidden", mask_col: str = "attention_mask"
) -> DataFrame:
    """Replace the token vectors and mask with `n_tokens` and the mean vector `pooled`, ignoring padding."""
    pooled_exprs = {
        "n_tokens": count_ones(mask_col),
        "pooled": mean_vector(vectors_col, mask_col),
    }
    return df.withColumns(pooled_exprs).drop(vectors_col, mask_col)


def mean_pool_rows(
    tokens: DataFrame,
    by: Sequence[str],
    vector_col: str = "vector",
    mask_col: str = "mask",
) -> DataFrame:
    """Like `mean_pool`, for input with one row per token. Token vectors are aggregated without collecting them."""
    masked_value = F.when(F.col(mask_col) == 1, F.col("value"))
    means = (
        tokens.select(
            *by, mask_col, F.posexplode(vector_col).alias("dimension", "value")
        )
        .groupBy(*by, "dimension")
        .agg(F.count(masked_value).alias("n_tokens"), F.avg(masked_value).alias("mean"))
    )
    pooled = F.sort_array(F.collect_list(F.struct("dimension", "mean")))["mean"]
    return means.groupBy(*by, "n_tokens").agg(
        F.when(F.col("n_tokens") > 0, pooled).alias("pooled")
    )


def _current(states: DataFrame, pooled: Column) -> DataFrame:
    """Return each sentence's latest pooled state. Pooling before deduplication avoids shuffling token vectors."""
    return get_latest_records(
        states.select("sentence", "state_no", pooled), ["sentence"], ["state_no"]
    )


def get_sentence_vectors(states: DataFrame) -> DataFrame:
    """Return each `sentence` with its latest `state_no` and mean-pooled `vector` (null if all tokens are padding)."""
    return _current(states, mean_vector("hidden", "attention_mask").alias("vector"))


def with_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add `vector_1` and `vector_2`, keeping only pairs where both sentences have a nonzero vector."""
    lookup = vectors.filter(has_direction("vector")).select("sentence", "vector")
    return lookup_join(
        pairs,
        lookup,
        {"vector_1": "sentence_1", "vector_2": "sentence_2"},
        "pair_no",
        "inner",
    )


def with_pooled_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add `encoded` (whether both sentences have a state), their `cosine` similarity and the scaled `prediction`."""
    lookup = vectors.select("sentence", F.struct("vector"))
    joined = lookup_join(
        pairs, lookup, {"state_1": "sentence_1", "state_2": "sentence_2"}, "pair_no"
    )
    similarity_exprs = {
        "encoded": F.isnotnull("state_1") & F.isnotnull("state_2"),
        "cosine": cosine("state_1.vector", "state_2.vector"),
    }
    return (
        joined.withColumns(similarity_exprs)
        .withColumn("prediction", F.col("cosine") * MAX_SCORE)
        .drop("state_1", "state_2")
    )


def compare_pooling(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """Correlate cosine similarity with the label for masked mean, unmasked mean and first-token pooling.

    All three are evaluated on the same pairs: those whose sentences have nonzero vectors under every method.
    """
    methods = {
        "mean": mean_vector("hidden", "attention_mask"),
        "unmasked": mean_vector("hidden"),
        "first": F.get("hidden", 0).cast("array<double>"),
    }
    pooled = _current(states, F.array(*methods.values()).alias("vectors"))
    lookup = pooled.filter(F.forall("vectors", has_direction)).select(
        "sentence", "vectors"
    )
    lookup_keys = {"vectors_1": "sentence_1", "vectors_2": "sentence_2"}
    return (
        lookup_join(
            filter_labelled(pairs, *LABELLED_SPLITS),
            lookup,
            lookup_keys,
            "pair_no",
            "inner",
        )
        .select("*", F.posexplode(F.lit(list(methods))).alias("position", "method"))
        .withColumn("cosine", cosine("vectors_1[position]", "vectors_2[position]"))
        .groupBy("method", "split")
        .agg(
            F.count("*").alias("n"),
            F.avg("cosine").alias("mean_cosine"),
            correlation("cosine").alias("pearson"),
        )
    )
