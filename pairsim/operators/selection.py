"""Helpers for deduplication, top-k selection, row replication and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsim.functions.columns import ColumnOrName


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by `version_cols`.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_winner")
    )
    return latest.select(*key_cols, "_winner.*").select(df.columns)


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their one-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def replicate_rows(df: DataFrame, name: str, values: Iterable[int | str]) -> DataFrame:
    """Replicate every row once per value in a small collection, such as epochs or batch sizes."""
    return df.withColumn(name, F.explode(F.lit(list(values))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
