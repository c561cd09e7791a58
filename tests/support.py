"""Test helpers for building small tables and comparing results."""

import csv
import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairsim.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def at(hours: float) -> datetime:
    return datetime(2026, 3, 2, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(spark, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from `rows` using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def pair(
    pair_no, split, sentence_1, sentence_2, label=None, id=..., source=None
) -> tuple:
    return (
        pair_no,
        f"{pair_no:05d}" if id is ... else id,
        split,
        source,
        sentence_1,
        sentence_2,
        label,
        at(0),
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table to `data_dir` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only `columns`."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def read_csv_folder(folder) -> tuple[set[tuple], list[list[str]]]:
    """Read a folder's CSV files in filename order with the `csv` module; return distinct headers and all records."""
    headers, records = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    return headers, records


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).arrow().read_all()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return a == b or len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_rows(_sorted_rows(actual), _sorted_rows(expected))


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def l1(predictions, labels) -> float:
    return float(np.mean(np.abs(np.subtract(predictions, labels))))


def pearson(predictions, labels) -> float:
    return float(np.corrcoef(predictions, labels)[0, 1])


def split_words(text: str) -> list[str]:
    """Split on Unicode whitespace. Unlike `str.split`, do not split on the four ASCII separator control characters."""
    return re.findall(r"[\S\x1c-\x1f]+", text)


def load_valid_pairs(data_dir: str, split: str) -> list[dict]:
    return [
        row
        for row in load(data_dir, "sentence_pairs")
        if row["split"] == split
        and is_finite(row["label"])
        and None not in (row["sentence_1"], row["sentence_2"])
    ]


def assert_beats_baseline(predictions, labels, train_labels) -> None:
    """Assert that predictions correlate with the labels and clearly beat a median-training-label baseline."""
    assert len(labels) >= 100 and np.isfinite(predictions).all()
    assert pearson(predictions, labels) >= 0.7
    assert l1(predictions, labels) <= 0.7 * l1(np.median(train_labels), labels)


def largest_task_share(df: DataFrame, *columns: str) -> float:
    """Measure skew as the fraction of rows in the largest partition when computing `columns`."""
    partition_ids = df.select(F.spark_partition_id(), *columns).toArrow()[0].to_numpy()
    return np.bincount(partition_ids).max() / len(partition_ids)


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, injecting a failure partway through each task's first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[:50]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch[50:]

    return df.mapInArrow(fail_first_attempt, df.schema)


def count_shuffled_rows(df: DataFrame, column: str = "") -> int:
    """Execute `df` and count shuffle records written. If `column` is set, count only shuffles that include it."""

    def count_shuffle_records(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_shuffle_records(plan.plan())
        child_total = sum(
            count_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )
        if (
            plan.nodeName() == "Exchange"
            and f"{column}:" in plan.schema().catalogString()
        ):
            return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    fresh_df = df.select("*")
    fresh_df.collect()
    return count_shuffle_records(fresh_df._jdf.queryExecution().executedPlan())


@contextmanager
def stage_figures(spark) -> Iterator[Counter]:
    """Yield a counter of stage metrics for the jobs run in the block, populated on exit.

    The keys are `stages` (stages run), `shuffled` (shuffle write bytes), `written` (output bytes),
    `rows_shuffled` (shuffle write records) and `memory` (peak execution memory summed over all tasks).
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = sc.dagScheduler().nextJobId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().nextJobId()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes()
            )
            metrics.update(memory=stage.peakExecutionMemory())
            metrics.update(
                rows_shuffled=stage.shuffleWriteRecords(),
                stages=int(stage.numCompleteTasks() > 0),
            )
