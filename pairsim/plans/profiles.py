"""Data profiling queries for the sentence pairs."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.functions.features import OVERLAP_FEATURES
from pairsim.operators import pairs
from pairsim.sources.tables import read_table


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, examples and mini-batches in each split."""
    return pairs.split_counts(read_table(spark, data_dir, "sentence_pairs"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution of the train, dev and test splits."""
    return pairs.label_distribution(read_table(spark, data_dir, "sentence_pairs"))


def distinct_sentence_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sentence count for sizing translation or encoding jobs."""
    return pairs.estimate_distinct_sentences(
        read_table(spark, data_dir, "sentence_pairs")
    )


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word overlap, trigram overlap and length ratio features for each complete pair."""
    complete_pairs = pairs.complete(
        read_table(spark, data_dir, "sentence_pairs", spread=True)
    )
    return pairs.pair_features(complete_pairs).select("pair_no", *OVERLAP_FEATURES)
