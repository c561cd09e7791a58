import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pairsim.jobs.publishing import PredictionTable
from pairsim.operators.side_table import MAX_BROADCAST_BYTES_KEY, MaterializedTable
from pairsim.plans.ensembles_sql import UPSERT_PREDICTIONS
from pairsim.sources import files
from pairsim.sources.buckets import Segment, count_rows, count_segments_to_keep
from pairsim.sources.commits import CommitConflictError
from pairsim.sources.keyed_table import KeyedTable
from tests.odd_tables import MODEL_PREDICTIONS
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
)


def _make_table(spark, out_dir: str, **table_options) -> KeyedTable:
    return KeyedTable(
        spark, out_dir, "id BIGINT, version INT", ["id"], ["version"], **table_options
    )


def _make_versioned_rows(spark, start: int, stop: int, version: int):
    return spark.range(start, stop, numPartitions=2).withColumn(
        "version", F.lit(version)
    )


def _manifest_pieces(table: KeyedTable) -> set[Segment]:
    return {segment for segments in table.manifest().values() for segment in segments}


def test_upserts_are_idempotent_and_order_independent(spark, odd_dir, out_dir):
    table = PredictionTable(spark, out_dir, bucket_rows=8, max_pieces=2)
    log_rows = random.Random(5).sample(MODEL_PREDICTIONS, len(MODEL_PREDICTIONS))
    for start in (0, 1, 1, 2, 3, 4, 0):
        table.merge(make_input_df(spark, "model_predictions", log_rows[start::5]))
    assert len(table.manifest()) > 1 and max(map(len, table.manifest().values())) <= 2

    failing_df = make_input_df(spark, "model_predictions", log_rows).withColumn(
        "pair_no", F.raise_error("disk full").cast("long")
    )
    with pytest.raises(Exception, match="disk full"):
        table.merge(failing_df)
    expected = run_sql(UPSERT_PREDICTIONS, odd_dir)
    assert_same_rows(
        PredictionTable(spark, out_dir).read().select(expected.column_names).toArrow(),
        expected,
    )


@pytest.mark.parametrize("bucket_rows", [10, 1000])
def test_manifest_counts_distinct_keys_and_omits_empty_segments(
    spark, out_dir, bucket_rows
):
    table = _make_table(spark, out_dir, bucket_rows=bucket_rows)
    table.merge(_make_versioned_rows(spark, 0, 0, 0))
    assert table.exists() and not _manifest_pieces(table)
    table.merge(
        _make_versioned_rows(spark, 0, 40, 0).union(
            _make_versioned_rows(spark, 30, 50, 1)
        )
    )
    table.merge(_make_versioned_rows(spark, 0, 50, 2).filter("id < 0"))
    assert count_rows(list(_manifest_pieces(table))) == 50 and all(
        segment.n_rows for segment in _manifest_pieces(table)
    )


def test_small_upsert_rewrites_only_affected_buckets(spark, out_dir):
    table = _make_table(spark, out_dir, bucket_rows=100, max_pieces=1)
    table.merge(_make_versioned_rows(spark, 0, 1600, 0))
    initial_segments = _manifest_pieces(table)
    table.merge(
        _make_versioned_rows(spark, 7, 9, 1).withColumn("id", F.col("id").cast("int"))
    )
    assert (
        len(initial_segments) == 16
        and 1 <= len(initial_segments - _manifest_pieces(table)) <= 2
    )
    assert collect_sorted_rows(table.read()) == [
        (key, int(key in (7, 8))) for key in range(1600)
    ]
    assert count_shuffled_rows(table.read()) == 0


def test_upserts_across_all_buckets_do_not_rewrite_large_segments(
    spark, out_dir, setting
):
    table = _make_table(spark, out_dir, bucket_rows=2000, max_pieces=2)
    table.merge(_make_versioned_rows(spark, 0, 8000, 0))
    large_segments = _manifest_pieces(table)
    for version in (1, 2, 3):
        table.merge(
            _make_versioned_rows(spark, 50 * version, 50 * version + 100, version)
        )
    assert (
        large_segments < _manifest_pieces(table)
        and count_rows(list(_manifest_pieces(table) - large_segments)) == 200
    )

    setting(MAX_BROADCAST_BYTES_KEY, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    current_df = table.read()
    assert collect_sorted_rows(current_df) == [
        (key, min(key // 50, 3) if key < 250 else 0) for key in range(8000)
    ]
    assert count_shuffled_rows(current_df) < 1500


def test_compaction_keeps_write_amplification_low():
    segments, rows_rewritten = [], 0
    for _ in range(5000):
        segments.append(Segment("", 1))
        if len(segments) > 6:
            n_retained = count_segments_to_keep(segments, 6)
            segments[n_retained:] = [Segment("", count_rows(segments[n_retained:]))]
            rows_rewritten += segments[-1].n_rows
    assert len(segments) <= 6 and rows_rewritten < 15 * 5000


def test_key_lookup_prunes_buckets(spark, out_dir):
    table = _make_table(spark, out_dir, bucket_rows=100)
    table.merge(_make_versioned_rows(spark, 0, 1600, 0))
    table.merge(_make_versioned_rows(spark, 5, 6, 1))
    matched_df = table.find(MaterializedTable(spark.range(5, 3000, 1000), "wanted"))
    assert collect_sorted_rows(matched_df) == [(5, 1), (1005, 0)]
    assert (
        len(
            {
                Path(path).parent.name
                for path in matched_df.inputFiles()
                if "bucket=" in path
            }
        )
        <= 3
    )


@pytest.mark.parametrize("writes_allowed", range(4))
def test_merge_is_atomic_when_interrupted_at_any_write(
    spark, out_dir, monkeypatch, writes_allowed
):
    table = _make_table(spark, out_dir, max_pieces=1)
    original_write = files.write_bytes
    remaining_writes = iter(range(writes_allowed))
    table.merge(_make_versioned_rows(spark, 0, 2, 0))

    def write_or_interrupt(*args) -> None:
        if next(remaining_writes, None) is None:
            raise InterruptedError
        original_write(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", write_or_interrupt)
        table.merge(_make_versioned_rows(spark, 1, 3, 1))
    expected = [(0, 0), (1, 0)] if writes_allowed < 2 else [(0, 0), (1, 1), (2, 1)]
    assert collect_sorted_rows(_make_table(spark, out_dir).read()) == expected


def test_stale_writer_raises_conflict_instead_of_overwriting_concurrent_commit(
    spark, out_dir, monkeypatch
):
    stale_writer = _make_table(spark, out_dir)
    concurrent_writer = _make_table(spark, out_dir)
    stale_snapshot = stale_writer._current()
    monkeypatch.setattr(stale_writer, "_current", lambda: stale_snapshot)
    concurrent_writer.merge(_make_versioned_rows(spark, 0, 1, 0))
    with pytest.raises(CommitConflictError):
        stale_writer.merge(_make_versioned_rows(spark, 1, 2, 0))
    assert collect_sorted_rows(concurrent_writer.read()) == [(0, 0)]


def test_superseded_segments_are_deleted_only_by_the_run_that_wrote_them(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("pairsim.sources.keyed_table.KEPT_VERSIONS", 0)
    _make_table(spark, out_dir).merge(_make_versioned_rows(spark, 0, 2, 0))
    table = _make_table(spark, out_dir, max_pieces=1)
    previous_segments = _manifest_pieces(table)
    table.merge(_make_versioned_rows(spark, 1, 2, 1))
    stored_dirs = {
        str(path.relative_to(out_dir))
        for path in Path(out_dir).glob("pieces/*/bucket=*")
    }
    assert stored_dirs == {
        segment.folder for segment in previous_segments | _manifest_pieces(table)
    }
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1)]
