"""Queries on sentence pair CSV files. Input files are first restored from the `csv_lines` archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.defaults import SPLITS
from pairsim.jobs import pair_files as jobs
from pairsim.operators.selection import union_all
from pairsim.sources.line_archive import restore_files
from pairsim.sources.pair_files import FAULT_TYPES, STAGE_SPLITS, validate_files
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table


def _restore_input_files(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return restore_files(read_table(spark, data_dir, "csv_lines"), SPLITS)


def validate_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input files before a run, counting each file's records by fault type."""
    report = validate_files(
        spark, _restore_input_files(spark, data_dir)
    ).withColumnRenamed("split", "kind")
    return report.select(
        "file_name", "kind", "has_label", "n_records", *FAULT_TYPES, "n_sound"
    )


def ingest_pair_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the input files into one typed table, quarantining invalid records."""
    valid_pairs = jobs.ingest_pair_files(
        spark,
        _restore_input_files(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )
    return valid_pairs.drop("file_path", "row_idx")


def load_stage_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the splits for the fit and test stages as row-indexed texts and targets."""
    paths = _restore_input_files(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    return union_all(
        jobs.load_stage(spark, paths, stage, f"{output_folder}/{stage}").select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage in STAGE_SPLITS
    )


def export_pair_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the pairs as CSV, one folder per split, and read them back so the round trip can be verified."""
    paths = jobs.export_pair_files(
        read_table(spark, data_dir, "sentence_pairs"),
        resolve_output_folder(spark, out_dir),
    )
    return jobs.read_raw_records(spark, paths)
