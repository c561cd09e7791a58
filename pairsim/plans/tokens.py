"""Queries that tokenize sentence pairs and evaluate vocabulary coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.jobs.examples import store_examples
from pairsim.operators import token_reports
from pairsim.operators.examples import encode_pairs, join_text, pad_tokens
from pairsim.operators.pairs import complete, filter_splits
from pairsim.operators.tokenizers import (
    SubwordTokenizer,
    WholeWords,
    count_token,
    tokenize,
)
from pairsim.operators.vocabulary import build_subword_tokenizer
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table


def _load_pairs_and_tokenizer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SubwordTokenizer]:
    pairs = read_table(spark, data_dir, "sentence_pairs", spread=True)
    return pairs, build_subword_tokenizer(read_table(spark, data_dir, "wordpieces"))


def tokenize_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pair's concatenated text as subword ids and count unknown tokens."""
    pairs, tokenizer = _load_pairs_and_tokenizer(spark, data_dir)
    return tokenize(join_text(complete(pairs)), tokenizer).select(
        "pair_no",
        "token_ids",
        F.array_size("token_ids").alias("n_tokens"),
        count_token("token_ids", tokenizer.special.unk).alias("n_unknown"),
    )


def tokenize_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode pairs with the 500 most frequent training words, for users without a subword vocabulary."""
    pairs = read_table(spark, data_dir, "sentence_pairs", spread=True)
    tokenizer = WholeWords.fit(filter_splits(pairs, "train"))
    encoded = pad_tokens(encode_pairs(complete(pairs), tokenizer), tokenizer.special)
    return encoded.select(
        "pair_no",
        "input_ids",
        count_token("token_ids", tokenizer.special.unk).alias("n_unknown"),
    )


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation and padding at maximum sequence lengths of 64, 160 and 512 tokens."""
    return token_reports.truncation_report(*_load_pairs_and_tokenizer(spark, data_dir))


def token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate token sequence length quantiles to help choose a maximum length."""
    return token_reports.compute_length_quantiles(
        *_load_pairs_and_tokenizer(spark, data_dir)
    )


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary words."""
    return token_reports.unknown_words(*_load_pairs_and_tokenizer(spark, data_dir))


def prepare_examples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pairs as fixed-length model examples, with labels where available."""
    pairs = read_table(spark, data_dir, "sentence_pairs", as_stored=True)
    tokenizer = build_subword_tokenizer(read_table(spark, data_dir, "wordpieces"))
    return store_examples(pairs, tokenizer, resolve_output_folder(spark, out_dir))
