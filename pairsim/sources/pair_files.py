"""Readers for sentence pair and submission template CSV files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.defaults import TEXT_COLUMNS
from pairsim.sources.csv_records import FILE_COLUMNS, CsvFiles, Paths, field
from pairsim.sources.sinks import write_table

REQUIRED_COLUMNS = ("id", *TEXT_COLUMNS)
PAIR_COLUMNS = (*REQUIRED_COLUMNS, "label")
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
FAULT_TYPES = ("bad_header", "bad_fields", "bad_sentence", "bad_label")
STAGE_SPLITS = {"fit": ("train", "dev"), "test": ("test", "predict")}
TEMPLATE_COLUMNS = ("id", "target")


class PairColumns(NamedTuple):
    """CSV header names for the columns of a sentence pair."""

    id: str = "id"
    sentence_1: str = "sentence_1"
    sentence_2: str = "sentence_2"
    label: str = "label"


def _missing_header_columns(required: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(required)), "header")


def _with_pair_fields(records: DataFrame, columns: PairColumns) -> DataFrame:
    """Extract pair fields by header name and set `fault` to the first of `FAULT_TYPES` that applies."""
    *required, label = columns
    field_exprs = dict(zip(REQUIRED_COLUMNS, map(field, required)))
    field_exprs["label"] = F.when(F.col("split") != "predict", field(label))
    fault = (
        F.when(F.array_size(_missing_header_columns(required)) > 0, "bad_header")
        .when(F.array_size("fields") != F.array_size("header"), "bad_fields")
        .when(F.isnull("sentence_1") | F.isnull("sentence_2"), "bad_sentence")
        .when(~F.col("label").rlike(DECIMAL_PATTERN), "bad_label")
    )
    return records.withColumns(field_exprs).withColumn("fault", fault)


def parse_pairs(records: DataFrame, columns: PairColumns = PairColumns()) -> DataFrame:
    """Parse each record into a typed row. Invalid records have `fault` set and keep their raw text in `record`."""
    return _with_pair_fields(records, columns).select(
        *FILE_COLUMNS,
        "record_no",
        "row_idx",
        *REQUIRED_COLUMNS,
        F.col("label").try_cast("double").alias("label"),
        "fault",
        F.when(F.isnotnull("fault"), F.col("record")).alias("record"),
    )


def read_pairs(
    spark: SparkSession, paths: Paths, columns: PairColumns = PairColumns()
) -> DataFrame:
    """Read the pair files under each `split: path`. Labels of the predict split are discarded."""
    return parse_pairs(CsvFiles(spark, paths).records(), columns)


def get_stage_paths(paths: Paths, stage: str) -> Paths:
    """Return the paths for a stage: train and dev for 'fit', test and predict for 'test'."""
    if stage not in STAGE_SPLITS:
        raise ValueError(f"stage must be one of {list(STAGE_SPLITS)}, not {stage!r}")
    return {split: paths[split] for split in STAGE_SPLITS[stage]}


def load_splits(
    spark: SparkSession, paths: Paths, stage: str, columns: PairColumns = PairColumns()
) -> DataFrame:
    """Read only the splits used by `stage`. Two splits may share a path."""
    return read_pairs(spark, get_stage_paths(paths, stage), columns)


def find_missing_columns(
    csv_files: CsvFiles, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the files whose header lacks required columns, listing those columns in `missing`."""
    headers = csv_files.headers().select(
        *FILE_COLUMNS, _missing_header_columns(required).alias("missing")
    )
    return headers.filter(F.array_size("missing") > 0)


def store_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Write parsed records in one pass, partitioned by status (`sound` or `quarantined`) and split."""
    status = F.when(F.isnull("fault"), "sound").otherwise("quarantined")
    return write_table(
        pairs.withColumn("status", status), path, partition_by=["status", "split"]
    )


def filter_valid_records(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(F.col("status") == "sound").drop(
        "status", "fault", "record"
    )


def validate_files(
    spark: SparkSession, paths: Paths, columns: PairColumns = PairColumns()
) -> DataFrame:
    """Count each file's records by fault type. Header-only files are included."""
    csv_files = CsvFiles(spark, paths)
    validated_df = _with_pair_fields(csv_files.records(), columns)
    results_df = validated_df.select(
        *FILE_COLUMNS, F.coalesce("fault", F.lit("n_sound")).alias("verdict")
    )
    results_df = results_df.unionByName(csv_files.headers(), allowMissingColumns=True)
    return results_df.groupBy(*FILE_COLUMNS).agg(
        F.bool_or(F.array_contains("header", columns.label)).alias("has_label"),
        F.count("verdict").alias("n_records"),
        *[
            F.count_if(F.col("verdict") == name).alias(name)
            for name in (*FAULT_TYPES, "n_sound")
        ],
    )


def parse_template(
    csv_files: CsvFiles, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse the 'template' split into `row_idx` and string columns. `columns` defaults to the first file's header."""
    if columns is None:
        first_file = (
            csv_files.headers()
            .filter("split = 'template'")
            .orderBy("file_name", "file_path")
            .first()
        )
        columns = first_file.header if first_file else TEMPLATE_COLUMNS
    return csv_files.records("template").select(
        "row_idx", *[field(name).alias(name) for name in columns]
    )


def read_template(
    spark: SparkSession, path: str | list[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a submission template, preserving its columns, row order and leading zeros in ids."""
    return parse_template(CsvFiles(spark, {"template": path}), columns)
