"""Reports on vocabulary coverage, sequence length and truncation for sentence pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import TEXT_COLUMNS
from pairsim.functions.sequences import NUM_SPECIAL_TOKENS
from pairsim.operators.metrics import compute_quantiles
from pairsim.operators.pairs import complete
from pairsim.operators.selection import replicate_rows
from pairsim.operators.tokenizers import MAX_UNIT_LENGTH, SubwordTokenizer, Tokenizer


def _count_pair_tokens(pairs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    token_cols = dict(zip(("first", "second"), TEXT_COLUMNS))
    tokenized = tokenizer.with_tokens(complete(pairs), token_cols)
    return tokenized.select(
        "split", *[F.array_size(name).alias(name) for name in token_cols]
    )


def truncation_report(
    pairs: DataFrame, tokenizer: Tokenizer, max_lengths: Sequence[int] = (64, 160, 512)
) -> DataFrame:
    """Count truncated pairs, dropped tokens and padding tokens per split and maximum length."""
    token_budget = F.col("max_length") - NUM_SPECIAL_TOKENS
    second_offset = F.col("first") + 1
    overflow = second_offset + F.col("second") - token_budget
    return (
        replicate_rows(_count_pair_tokens(pairs, tokenizer), "max_length", max_lengths)
        .groupBy("split", "max_length")
        .agg(
            F.count("*").alias("n"),
            F.count_if(overflow > 0).alias("truncated"),
            F.count_if((F.col("second") > 0) & (second_offset >= token_budget)).alias(
                "second_lost"
            ),
            F.sum(F.greatest(overflow, F.lit(0))).alias("tokens_lost"),
            F.sum(F.greatest(-overflow, F.lit(0))).alias("padding"),
        )
    )


def compute_length_quantiles(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Per split, the longest sequence and quantiles of the length, special tokens included."""
    length = F.col("first") + F.col("second") + (NUM_SPECIAL_TOKENS + 1)
    lengths = _count_pair_tokens(pairs, tokenizer).withColumn("n_tokens", length)
    return compute_quantiles(
        lengths,
        "n_tokens",
        percentiles,
        ["split"],
        also=[F.max("n_tokens").alias("longest")],
    )


def unknown_words(pairs: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    """Return each out-of-vocabulary text unit with its occurrence count and the number of pairs containing it."""
    unknown_units = tokenizer.with_unknown_units(
        pairs, {"units": F.concat_ws(" ", *TEXT_COLUMNS)}
    )
    # Deduplicate units within each row to avoid a distinct count over (unit, pair).
    units_by_count_type = F.create_map(
        F.lit("occurrence"), "units", F.lit("pair"), F.array_distinct("units")
    )
    return (
        unknown_units.select(F.explode(units_by_count_type).alias("counts_as", "units"))
        .select("counts_as", F.explode("units").alias("unit"))
        .groupBy("unit")
        .agg(
            F.count_if(F.col("counts_as") == "occurrence").alias("occurrences"),
            F.count_if(F.col("counts_as") == "pair").alias("n_pairs"),
        )
        .withColumn("too_long", F.length("unit") > MAX_UNIT_LENGTH)
    )
