"""Queries that order sentence pairs and group them into mini-batches."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.jobs.examples import store_training_batches
from pairsim.operators import batching
from pairsim.operators.pairs import held_out, filter_splits
from pairsim.operators.vocabulary import build_subword_tokenizer
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table


def ordered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pair a row index and a mini-batch in file order."""
    return batching.ordered_batches(
        read_table(spark, data_dir, "sentence_pairs").select("pair_no", "split")
    )


def shuffle_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle and batch the training pairs in a different, reproducible order for each of three epochs."""
    train_pairs = filter_splits(
        read_table(spark, data_dir, "sentence_pairs"), "train"
    ).select("pair_no")
    batched = batching.make_batches(batching.shuffle_rows(train_pairs, epochs=range(3)))
    return batched.select("epoch", "pair_no", "row_idx", "batch_id")


def shuffled_train_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write two epochs of shuffled, collated mini-batches for training."""
    pairs = read_table(spark, data_dir, "sentence_pairs", spread=True)
    tokenizer = build_subword_tokenizer(read_table(spark, data_dir, "wordpieces"))
    return store_training_batches(
        pairs, tokenizer, resolve_output_folder(spark, out_dir), epochs=2
    )


def collate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate the dev, test and predict examples into ordered mini-batches of model inputs."""
    pairs = held_out(read_table(spark, data_dir, "sentence_pairs", spread=True))
    tokenizer = build_subword_tokenizer(read_table(spark, data_dir, "wordpieces"))
    return batching.build_evaluation_batches(pairs, tokenizer).drop("n")
