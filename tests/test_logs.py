import pytest

from pairsim.arrays import create_local_dataframe
from pairsim.sources import logs
from pairsim.sources.logs import process_log_increment
from tests.support import collect_sorted_rows


def _make_log(spark, entry_numbers):
    return create_local_dataframe(
        spark, [(entry_no,) for entry_no in entry_numbers], "entry_no BIGINT"
    )


def _process_increment(spark, path: str, *entry_numbers: int) -> list[int] | None:
    """Run one increment and return the entry numbers passed to the callback, or None if it was not called."""
    batches = []
    process_log_increment(
        _make_log(spark, entry_numbers), "entry_no", path, batches.append
    )
    return (
        [entry_no for (entry_no,) in collect_sorted_rows(*batches)] if batches else None
    )


def test_processes_only_new_rows(spark, out_dir):
    assert _process_increment(spark, out_dir) is None
    assert _process_increment(spark, out_dir, -5, 0, 0) == [-5, 0, 0]
    assert _process_increment(spark, out_dir, 0, -5, 0) is None
    assert _process_increment(spark, out_dir, -5, 0, 0, 7, 2**62) == [7, 2**62]


def test_late_row_triggers_replay_from_preceding_watermark(spark, out_dir):
    for last_entry_no in (10, 20, 30):
        _process_increment(spark, out_dir, *range(10, last_entry_no + 1, 10))
    assert _process_increment(spark, out_dir, 10, 15, 20, 30) == [15, 20, 30]
    assert _process_increment(spark, out_dir, 10, 15, 20, 25, 30) == [25, 30]
    assert _process_increment(spark, out_dir, 10, 15, 20, 25, 30) is None


def test_replaced_row_below_all_retained_watermarks_triggers_full_replay(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(logs, "KEPT_MARKS", 1)
    _process_increment(spark, out_dir, 1)
    _process_increment(spark, out_dir, 1, 3, 9)
    assert _process_increment(spark, out_dir, 1, 4, 9) == [1, 4, 9]


def test_rows_are_reprocessed_after_interruption(spark, out_dir):
    def interrupt(batch_df) -> None:
        raise InterruptedError

    _process_increment(spark, out_dir, 1)
    with pytest.raises(InterruptedError):
        process_log_increment(_make_log(spark, [1, 2]), "entry_no", out_dir, interrupt)
    assert _process_increment(spark, out_dir, 1, 2) == [2]
