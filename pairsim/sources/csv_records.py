"""Parallel reader for CSV files of any size, with per-file headers and exact record positions.

Spark's CSV source reads each file in a single task when fields may contain newlines, applies one header to all
files, and cannot distinguish a short record from one with trailing empty fields. The files are therefore scanned as
text, using the normal input splits (called "chunks" here).

A quote opens a quoted field only at the start of the field, and is literal text elsewhere. A task cannot know whether
its chunk starts inside a quoted field, so a first pass scans for both cases and emits one stats row per chunk. These
stats determine the actual quote state, and hold the headers and the tails of records that span chunk boundaries.
Records are then read directly from the files, without copying them to scratch storage or shuffling any lines.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pairsim.operators.selection import union_all
from pairsim.operators.side_table import MaterializedTable
from pairsim.sources.csv_chunks import (
    RECORD_SCHEMA,
    CHUNK_STATS_SCHEMA,
    cut_records,
    tally_chunks,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a quoted field up to its closing quote, with inner quotes doubled. Text after the closing quote is preserved.
OPEN_FIELD = r'"(?:[^"]++|"")*+'
FIELD = rf'({OPEN_FIELD}"[^,]*+|[^,]*+),'
ENDS_IN_OPEN_FIELD = (
    rf'\A{BYTE_ORDER_MARK}?+(?:(?:{OPEN_FIELD}"[^,]*+|[^",][^,]*+)?+,)*+{OPEN_FIELD}\z'
)

# A partition folder matching this pattern represents one logical file, stored as part files to be read in name order.
FILE_NAME_PARTITION_PATTERN = r"/file_name=([^/]+)/[^/]+$"

FILE_COLUMNS = ["split", "file_name", "file_path"]

Paths = Mapping[str, str | list[str]]


def _pin_scan_partitions(scan_df: DataFrame) -> DataFrame:
    """Plan the scan once. Otherwise each pass would recompute the input splits from the cores available at the time."""
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            scan_df._jdf.javaRDD(), scan_df._jdf.schema()
        ),
        spark,
    )


def _scan_lines(spark: SparkSession, split: str, path: str | list[str]) -> DataFrame:
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    columns = {
        "chunk": F.xxhash64(F.lit(split), file_path, block_start),
        "path": file_path.cast("binary"),
        "start": block_start,
        "line": line.cast("binary"),
        "filled": ~line.isin("", "\r"),
        "opens": line.contains('"') & line.rlike(ENDS_IN_OPEN_FIELD),
        "stays_open": ~line.contains('"')
        | F.concat(F.lit('"'), line).rlike(ENDS_IN_OPEN_FIELD),
    }
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return _pin_scan_partitions(
        lines_df.select(*columns.values()).toDF(*columns)
    ).withColumn("split", F.lit(split))


def _decode_file_name(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _concat_leads(condition: Column, window: WindowSpec) -> Column:
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.array_join(
        F.collect_list(F.when(condition, F.col("lead").cast("string"))).over(
            full_window
        ),
        "\n",
    )


def _resolve_chunk_boundaries(stats_df: DataFrame) -> DataFrame:
    """Return each chunk's file, `header`, initial quote state (`inside`) and the tail of its last record (`rest`).

    `earlier` counts the file's records that start before the chunk, including the header. `file_start` counts the
    records in the split's preceding files. `lacks_lead` is set if the lead is needed but exceeded the size limit.
    """
    path = F.col("path").cast("string")
    partition_value = F.regexp_extract(path, FILE_NAME_PARTITION_PATTERN, 1)
    file_name = F.when(
        partition_value != "", _decode_file_name(partition_value)
    ).otherwise(F.substring_index(path, "/", -1))
    file_path = F.regexp_replace(path, FILE_NAME_PARTITION_PATTERN, "/file_name=$1")
    file_window = Window.partitionBy(*FILE_COLUMNS).orderBy("order")

    # Like a line, a chunk preserves the quote state, toggles it, or resets it to a fixed value.
    opens, stays_open = (
        F.col(name)["ends_inside"].cast("int") for name in ("if_outside", "if_inside")
    )
    reset_state = F.last(
        F.when(opens == stays_open, opens - F.col("flips")), ignorenulls=True
    ).over(file_window)
    # An unclosed quote would turn the rest of its file into one enormous record.
    has_unclosed_quote = F.col("after") & F.isnull(F.lead("chunk").over(file_window))
    quote_error = F.raise_error(
        F.concat(F.lit("a quote is never closed in "), "file_path")
    )

    in_quotes = F.col("inside")
    n_started = F.col("n_started")
    starts_header = (F.col("earlier") == 0) & (n_started > 0)
    boundary_cols = {
        "lacks_lead": (in_quotes | starts_header) & F.isnull("lead"),
        "line": _concat_leads(
            starts_header | (in_quotes & (F.col("earlier") == 1)), file_window
        ),
        "rest": _concat_leads(
            in_quotes, Window.partitionBy(*FILE_COLUMNS, "earlier").orderBy("order")
        ),
    }
    header = F.when(
        F.col("earlier") + n_started > 0, F.transform(_raw_fields(), _unquote)
    )
    n_records = F.sum(n_started - starts_header.cast("int"))
    cumulative_records = n_records.over(
        Window.partitionBy("split").orderBy("file_name", "file_path")
    )
    return (
        stats_df.withColumns(
            {
                "file_name": _decode_file_name(file_name),
                "file_path": _decode_file_name(file_path),
            }
        )
        .withColumn("order", F.struct(F.length("path"), "path", "start"))
        .withColumn("flips", F.sum((opens > stays_open).cast("int")).over(file_window))
        .withColumn(
            "after", (F.coalesce(reset_state, F.lit(0)) + F.col("flips")) % 2 == 1
        )
        .withColumn(
            "inside",
            F.when(has_unclosed_quote, quote_error).otherwise(
                F.lag("after", 1, False).over(file_window)
            ),
        )
        .withColumn(
            "reading",
            F.when(in_quotes, F.col("if_inside")).otherwise(F.col("if_outside")),
        )
        .select("chunk", *FILE_COLUMNS, "order", "n_bytes", "inside", "reading.*")
        .withColumn("earlier", F.sum(n_started).over(file_window) - n_started)
        .withColumns(boundary_cols)
        .withColumn("line", F.ltrim("line", F.lit(BYTE_ORDER_MARK)))
        .withColumns(
            {
                "header": header,
                "rest": F.when(F.col("ends_inside"), F.lead("rest").over(file_window)),
            }
        )
        .withColumn(
            "file_start",
            cumulative_records - n_records.over(Window.partitionBy(*FILE_COLUMNS)),
        )
        .select(
            "chunk",
            *FILE_COLUMNS,
            "header",
            "inside",
            "rest",
            "earlier",
            "file_start",
            "n_bytes",
            "lacks_lead",
        )
    )


def _line_without_cr() -> Column:
    """Return a record's `line` without the carriage return of a CRLF ending."""
    return F.expr("if(endswith(line, chr(13)), left(line, length(line) - 1), line)")


def _raw_fields() -> Column:
    return F.regexp_extract_all(
        F.concat(_line_without_cr(), F.lit(",")), F.lit(FIELD), 1
    )


def _unquote(raw: Column) -> Column:
    quoted_text = F.substr(F.regexp_extract(raw, OPEN_FIELD, 0), F.lit(2))
    trailing_text = F.regexp_replace(raw, rf'\A{OPEN_FIELD}"?', "")
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(raw.startswith('"'), unquoted).otherwise(raw)


class CsvFiles:
    """Reads the CSV files for each `split: path` entry, where a path is a file, a folder, a glob or a list of those.

    The constructor runs the first pass. The files must not change afterwards while records are still being read.
    """

    def __init__(self, spark: SparkSession, paths: Paths):
        self._lines = {
            split: _scan_lines(spark, split, path) for split, path in paths.items()
        }
        self._chunks = self._first_pass({})
        # Safe to collect: at most one small row per input split, less than the metadata Spark already holds for it.
        boundaries = (
            self._chunks.rows.where("inside OR lacks_lead")
            .select("chunk", "inside", "lacks_lead")
            .collect()
        )
        self._starting_inside = {row.chunk for row in boundaries if row.inside}
        if long_leads := {
            row.chunk: row.inside for row in boundaries if row.lacks_lead
        }:
            self._chunks = self._first_pass(long_leads)

    def _first_pass(self, long_leads: Mapping[int, bool]) -> MaterializedTable:
        lines_df = union_all(self._lines.values())
        stats_df = lines_df.mapInArrow(
            partial(tally_chunks, long_leads), from_arrow_schema(CHUNK_STATS_SCHEMA)
        )
        return MaterializedTable(_resolve_chunk_boundaries(stats_df), "csv-chunks")

    def headers(self) -> DataFrame:
        """Return split, file_name, file_path and `header` (column names) for each file that has one, without a rescan."""
        return (
            self._chunks.rows.select(*FILE_COLUMNS, "header")
            .where(F.isnotnull("header"))
            .distinct()
        )

    def records(self, *splits: str) -> DataFrame:
        """Return the records of the given splits (default: all). Every action on the result rereads their files.

        Columns: those of `headers`, record_no (zero-based within each file), row_idx (zero-based within the split,
        ordered by file name), record (the raw text) and fields (still quoted; see `field`).
        """
        lines_df = union_all(
            self._lines[split] for split in splits or self._lines
        ).drop("split", "path", "start")
        records_df = lines_df.mapInArrow(
            partial(cut_records, self._starting_inside), RECORD_SCHEMA
        )
        file_changed_error = F.raise_error(
            F.concat("file_path", F.lit(" changed while it was being read"))
        )
        record_prefix = F.col("line").cast("string")
        line = (
            F.when(F.isnull("bytes_read"), record_prefix)
            .when(
                F.col("bytes_read") == F.col("n_bytes"),
                F.concat_ws("\n", record_prefix, "rest"),
            )
            .otherwise(file_changed_error)
        )
        row_idx = (F.col("file_start") + F.col("record_no")).alias("row_idx")
        return (
            self._chunks.join_to(records_df, ["chunk"])
            .withColumns(
                {"line": line, "record_no": F.col("earlier") + F.col("number") - 1}
            )
            .where(F.col("record_no") >= 0)
            .select(
                *FILE_COLUMNS,
                "record_no",
                row_idx,
                "header",
                _line_without_cr().alias("record"),
                _raw_fields().alias("fields"),
            )
        )


def field(name: str) -> Column:
    """Return a record's unquoted value for header column `name`, or null if it is empty or missing."""
    raw = F.get("fields", F.array_position("header", name).cast("int") - 1)
    return F.when(~raw.isin("", '""'), _unquote(raw))
