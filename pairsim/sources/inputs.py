"""Fingerprint a job's inputs so that it never resumes after they have changed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.functions.columns import quote_column_names
from pairsim.operators.selection import union_all
from pairsim.sources.commits import CommitLog, TableCommitLog

MANIFEST_SCHEMA = "input STRING, part STRING, state STRING"
MAX_REPORTED_CHANGES = 3


class InputChangedError(ValueError):
    """Raised when a job's existing commits were produced from different inputs."""


def _list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's size and modification time without reading its content."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    fingerprint = F.format_string(
        "%d bytes written at %d ms", "length", F.unix_millis("modificationTime")
    )
    return files_df.select("path", fingerprint)


def _row_count_and_checksum(df: DataFrame) -> DataFrame:
    """Return the row count and a checksum that is independent of row order and file layout."""
    hash_inputs = [
        expr
        for name in quote_column_names(df.columns)
        for expr in (F.isnull(name), name)
    ]
    checksum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(38, 0)")).cast("string")
    return df.agg(
        F.lit(", ".join(df.columns)),
        F.format_string("%d rows with checksum %s", F.count("*"), checksum),
    )


def manifest(spark: SparkSession, inputs: Mapping[str, DataFrame | str]) -> DataFrame:
    """Return a fingerprint (`state`) for each `part` of each named `input`.

    A path is fingerprinted by file sizes and modification times, which avoids a scan. A DataFrame may have any source,
    or be a different query over the same files, so it is fingerprinted by its rows.
    """
    fingerprints = {
        name: (
            _list_file_metadata(spark, source)
            if isinstance(source, str)
            else _row_count_and_checksum(source)
        )
        for name, source in inputs.items()
    }
    return union_all(
        df.select(F.lit(name), "*").toDF("input", "part", "state")
        for name, df in fingerprints.items()
    )


def record_input_manifest(
    job_log: CommitLog, inputs: Mapping[str, DataFrame | str], resume: bool = True
) -> None:
    """Record the input `manifest` or, when resuming from existing commits, validate it against the recorded one."""
    manifest_log = TableCommitLog(
        job_log.spark, f"{job_log.path}/inputs", MANIFEST_SCHEMA
    )
    current_df = manifest(job_log.spark, inputs)
    if not (resume and job_log.finished()):
        manifest_log.append(current_df)
        return
    saved_df = manifest_log.read_last().withColumnRenamed("state", "was")
    diff_df = (
        saved_df.join(current_df, ["input", "part"], "full")
        .filter("NOT was <=> state")
        .fillna("absent")
    )
    if changes := diff_df.orderBy("input", "part").take(MAX_REPORTED_CHANGES):
        details = "; ".join(
            f"{row.input} ({row.part}) was {row.was} and is now {row.state}"
            for row in changes
        )
        raise InputChangedError(
            f"cannot resume {job_log.path} on other input: {details}; use a new folder"
        )
