"""Convert sentence pairs to fixed-length model examples. None of these steps triggers a shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import MAX_LENGTH, SEP, TEXT_COLUMNS
from pairsim.functions.numbers import is_finite
from pairsim.functions.sequences import (
    NUM_SPECIAL_TOKENS,
    attention_mask,
    add_special_tokens,
    pad_token_ids,
)
from pairsim.functions.text import concat_text_columns
from pairsim.guards import require_columns
from pairsim.operators.tokenizers import SpecialIds, Tokenizer, tokenize


def drop_columns(df: DataFrame, cols: Sequence[str] = ("id",)) -> DataFrame:
    """Drop columns that must not reach the model. Raise if one is missing, as that indicates the wrong input table."""
    require_columns(df, cols)
    return df.drop(*cols)


def extract_targets(df: DataFrame, cols: Sequence[str] = ("label",)) -> DataFrame:
    """Add `targets`, an array of the label columns.

    It is null (unlabelled) if a column is missing, a value is not finite or the split is `predict`.
    """
    if not cols or not set(cols) <= set(df.columns):
        return df.withColumn("targets", F.lit(None).cast("array<float>"))
    is_labelled = reduce(and_, map(is_finite, cols))
    if "split" in df.columns:
        is_labelled &= F.col("split") != "predict"
    return df.withColumn(
        "targets", F.when(is_labelled, F.array(*cols).cast("array<float>"))
    )


def join_text(
    df: DataFrame, cols: Sequence[str] = TEXT_COLUMNS, sep: str = SEP
) -> DataFrame:
    """Add `text` by concatenating the sentences with a literal separator and no extra spaces."""
    require_columns(df, cols)
    return df.withColumn("text", concat_text_columns(cols, sep))


def frame_tokens(
    df: DataFrame, special_ids: SpecialIds, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Add `input_ids` (`token_ids` with start and end tokens, limited to `max_length`) and a `truncated` flag."""
    return df.withColumns(
        {
            "input_ids": add_special_tokens(
                "token_ids", max_length, special_ids.cls, special_ids.sep
            ),
            "truncated": F.array_size("token_ids") > max_length - NUM_SPECIAL_TOKENS,
        }
    )


def pad_tokens(
    df: DataFrame, special_ids: SpecialIds, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Right-pad `input_ids` and add `attention_mask`. Call this last, after any shuffle."""
    return df.withColumns(
        {
            "input_ids": pad_token_ids("input_ids", max_length, special_ids.pad),
            "attention_mask": attention_mask("input_ids", max_length),
        }
    )


def encode_pairs(
    pairs_df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    cols: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Tokenize each pair as one sequence with special tokens. Truncation may remove the entire last sentence."""
    return frame_tokens(
        tokenize(join_text(pairs_df, cols), tokenizer), tokenizer.special, max_length
    )


def prepare_examples(
    pairs_df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    label_columns: Sequence[str] = ("label",),
    excluded_columns: Sequence[str] = ("id",),
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the text, label and id columns with `input_ids`, `attention_mask`, `truncated` and `targets`.

    Set `sorted_by` to the partition columns of the downstream write. Each task then sorts its rows before padding,
    so the writer does not have to buffer the larger padded rows.
    """
    examples_df = extract_targets(
        drop_columns(pairs_df, excluded_columns), label_columns
    )
    encoded_df = encode_pairs(examples_df, tokenizer, max_length, text_columns)
    encoded_df = (
        encoded_df.sortWithinPartitions(*sorted_by) if sorted_by else encoded_df
    )
    columns_to_drop = ("text", "token_ids", *text_columns, *label_columns)
    return pad_tokens(encoded_df, tokenizer.special, max_length).drop(*columns_to_drop)
