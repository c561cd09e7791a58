"""Writers for Parquet tables and CSV files."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from pairsim.functions.columns import quote_column_names
from pairsim.session import get_shuffle_partitions
from pairsim.sources import files

# RFC 4180 quoting. Spark's defaults would escape with backslashes, trim fields and quote empty strings.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Parquet codec for text-heavy tables, which are much larger with Spark's default codec.
COMPACT_CODEC = "zstd"

# Part files are numbered with five digits; beyond that, file name order would no longer match row order.
MAX_ORDERED_FILES = 100_000

# Name prefixes of the files that Spark writes.
SPARK_FILE_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def _safe_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites this package's previous output, or raise if `path` holds anything else.

    Ownership is tracked by a hidden marker file, created next to the folder before the first write.
    """
    spark = df.sparkSession
    parent, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent, f".{name}.pairsim")
    has_marker = files.exists(spark, marker_path)
    allowed_prefixes = (
        (*SPARK_FILE_PREFIXES, *(f"{column}=" for column in partition_by))
        if has_marker
        else ()
    )
    unexpected_entries = [
        child
        for child in files.children(spark, path)
        if not child.startswith(allowed_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not earlier output; choose another path"
        )
    if not has_marker:
        files.write_bytes(spark, marker_path, b"")
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write `df` as Parquet, overwriting previous output, and return the written table."""
    _safe_overwrite_writer(df, path, partition_by).parquet(
        path, compression=compression
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(quote_column_names(df.columns))
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files, each with a header, overwriting previous output."""
    _safe_overwrite_writer(df, path, partition_by).options(**CSV_OPTIONS).csv(path)


def write_ordered_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order_by: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write `columns` as CSV so that reading the files in name order yields rows sorted by `order_by`.

    `single_file` writes one file per folder for tools that require it. A single task writes that file, so use
    it only for output that will be read on a single machine anyway.
    """
    sort_keys = [*partition_by, order_by]
    if single_file:
        repartitioned_df = (
            df.repartition(*partition_by) if partition_by else df.repartition(1)
        )
    elif get_shuffle_partitions(df.sparkSession) > MAX_ORDERED_FILES:
        repartitioned_df = df.repartitionByRange(MAX_ORDERED_FILES, *sort_keys)
    else:
        repartitioned_df = df.repartitionByRange(*sort_keys)
    write_csv(
        repartitioned_df.sortWithinPartitions(*sort_keys).select(
            *partition_by, *quote_column_names(columns)
        ),
        path,
        partition_by,
    )
