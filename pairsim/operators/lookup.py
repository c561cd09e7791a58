"""Salted lookup joins for heavily skewed keys, such as one question that appears in a third of all pairs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import SEED
from pairsim.functions.columns import ColumnOrName, quote_column_names
from pairsim.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5
MAX_HOT_KEYS = 1000
SALTS_PER_TASK = 4


def detect_hot_keys(df: DataFrame, key_cols: Iterable[ColumnOrName]) -> list[int]:
    """Return hashes of the most frequent values in `key_cols`, estimated from a sample.

    They only affect how a join is partitioned: a missed or falsely detected hot key still joins correctly.
    """
    hashes = F.explode(F.array(*[F.xxhash64(key_col) for key_col in key_cols])).alias(
        "key"
    )
    counts_df = (
        df.sample(SAMPLE_FRACTION, seed=SEED).select(hashes).groupBy("key").count()
    )
    hot_keys_df = (
        counts_df.filter(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key for row in hot_keys_df.collect()]


def _is_hot_key(key_col: str, hot: list[int]) -> Column:
    return F.xxhash64(key_col).isin(hot)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    output_to_key: Mapping[str, str],
    salt_by: str,
    how: str = "left",
    hot: list[int] | None = None,
) -> DataFrame:
    """For each `output_col: key_col` in `output_to_key`, look up `key_col` and add its value as `output_col`.

    `lookup_df` has two columns, a unique key and its value, and may be as large as `df`. Rows with a hot key
    are salted by a hash of `salt_by`, and only those keys are replicated on the lookup side.
    Pass the hot key hashes as `hot` when they can be sampled from a cheaper source than `df`.
    """
    hot = detect_hot_keys(df, output_to_key.values()) if hot is None else hot
    n_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    max_salt = F.when(_is_hot_key("_key", hot), n_salts - 1).otherwise(0)
    salted_lookup_df = lookup_df.toDF("_key", "_value").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    joined_df = df
    for output_col, key_col in output_to_key.items():
        salt = F.when(
            _is_hot_key(key_col, hot), F.pmod(F.hash(salt_by), F.lit(n_salts))
        ).otherwise(0)
        salted_df = joined_df.withColumns({"_key": F.col(key_col), "_salt": salt})
        joined_df = salted_df.join(
            salted_lookup_df, ["_key", "_salt"], how
        ).withColumnRenamed("_value", output_col)
    return joined_df.select(*quote_column_names(df.columns), *output_to_key)
