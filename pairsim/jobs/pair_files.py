"""Jobs that ingest pairs from CSV files into tables and export them back to CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.defaults import SEP, SPLITS, TEXT_COLUMNS
from pairsim.functions.numbers import format_plain_decimal
from pairsim.operators.examples import drop_columns, extract_targets, join_text
from pairsim.operators.ordering import position_order, with_row_index
from pairsim.operators.pairs import valid_label
from pairsim.sources import files
from pairsim.sources.csv_records import FILE_COLUMNS, CsvFiles, Paths, field
from pairsim.sources.pair_files import (
    PAIR_COLUMNS,
    PairColumns,
    find_missing_columns,
    parse_pairs,
    read_pairs,
    filter_valid_records,
    get_stage_paths,
    store_pairs,
)
from pairsim.sources.scratch import temporary_scratch
from pairsim.sources.sinks import write_ordered_csv, write_table


@temporary_scratch()
def ingest_pair_files(
    spark: SparkSession,
    paths: Paths,
    out_dir: str,
    columns: PairColumns = PairColumns(),
) -> DataFrame:
    """Load CSV files into `out_dir/records`, partitioned by status and split, and return the valid records.

    Invalid records are written under `status=quarantined` with their file, position, fault and raw text.
    """
    return filter_valid_records(
        store_pairs(read_pairs(spark, paths, columns), f"{out_dir}/records")
    )


@temporary_scratch()
def load_stage(
    spark: SparkSession, paths: Paths, stage: str, out_dir: str
) -> DataFrame:
    """Return the valid records in the files for `stage` as split, row_idx, text and targets, without ids.

    Files whose header is missing a required column are reported in `out_dir/unreadable_files`.
    """
    csv_files = CsvFiles(spark, get_stage_paths(paths, stage))
    write_table(find_missing_columns(csv_files), f"{out_dir}/unreadable_files")
    valid = drop_columns(
        filter_valid_records(
            store_pairs(parse_pairs(csv_files.records()), f"{out_dir}/records")
        ),
        ["id"],
    )
    indexed = with_row_index(valid, position_order(), by=["split"])
    return extract_targets(join_text(indexed)).select(
        "split", "row_idx", "text", "targets"
    )


@temporary_scratch()
def ingest_by_roles(
    spark: SparkSession,
    paths: Paths,
    out_dir: str,
    text_columns: Sequence[str],
    target_columns: Sequence[str],
    dropped_columns: Sequence[str],
) -> DataFrame:
    """Load CSV files with an arbitrary schema into `out_dir/records`, adding `texts` and `targets` to every record.

    Raises ValueError if a file is missing a text or dropped column. `targets` is null for the predict split, and
    when any target value is not a finite number. Records with a null text or the wrong number of fields keep their
    row index and get the `status` 'quarantined'.
    """
    if not text_columns:
        raise ValueError("name at least one text column")
    csv_files = CsvFiles(spark, paths)
    if invalid_file := find_missing_columns(
        csv_files, [*text_columns, *dropped_columns]
    ).first():
        raise ValueError(
            f"{invalid_file.file_path} lacks the columns {invalid_file.missing}"
        )
    texts = F.array(*map(field, text_columns))
    fault = F.when(F.size("fields") != F.size("header"), "bad_fields").when(
        F.exists("texts", F.isnull), "bad_sentence"
    )
    targets = {
        f"target_{i}": field(name).try_cast("double")
        for i, name in enumerate(target_columns)
    }
    validated = (
        csv_files.records()
        .withColumns({**targets, "texts": texts})
        .withColumn("fault", fault)
    )
    record = F.when(F.isnotnull("fault"), F.col("record")).alias("record")
    parsed = extract_targets(validated, list(targets))
    parsed = parsed.select(
        *FILE_COLUMNS, "record_no", "row_idx", "texts", "targets", "fault", record
    )
    return store_pairs(parsed, f"{out_dir}/records")


def load_by_roles(
    spark: SparkSession,
    paths: Paths,
    out_dir: str,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    target_columns: Sequence[str] = ("label",),
    dropped_columns: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the valid records of `ingest_by_roles` as split, row_idx, text (joined in the given order) and targets."""
    valid = filter_valid_records(
        ingest_by_roles(
            spark, paths, out_dir, text_columns, target_columns, dropped_columns
        )
    )
    return valid.select(
        "split", "row_idx", F.array_join("texts", SEP).alias("text"), "targets"
    )


def export_pair_files(
    pairs: DataFrame, out_dir: str, single_file: bool = False
) -> dict[str, str]:
    """Write each split as CSV in `pair_no` order, and return the folder of each split.

    Non-finite labels and all labels in the predict split are left empty.
    """
    folder = f"{out_dir}/pairs"
    formatted = pairs.withColumn("label", format_plain_decimal(valid_label()))
    write_ordered_csv(
        formatted,
        folder,
        PAIR_COLUMNS,
        "pair_no",
        partition_by=["split"],
        single_file=single_file,
    )
    paths = {split: f"{folder}/split={split}" for split in SPLITS}
    for path in paths.values():
        files.make_folder(pairs.sparkSession, path)
    return paths


def read_raw_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all records, including invalid ones, with their row index within the split."""
    return read_pairs(spark, paths).select(
        "split", "row_idx", "id", *TEXT_COLUMNS, "label"
    )
