import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pairsim.functions.features import overlap_score
from pairsim.operators.ensemble import get_member_weights
from pairsim.operators.leaderboard import assign_boards
from pairsim.plans import streams, streams_sql
from pairsim.sources.tables import read_table
from pairsim.streaming.base import STATE_STORE_SETTING, StreamJob, backfill
from pairsim.streaming.leaderboard import LiveLeaderboard
from pairsim.streaming.monitors import EpochMonitor, PredictionMonitor
from pairsim.streaming.scoring import LiveEnsemble, PairScoring
from tests.odd_tables import TABLES
from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_rows,
    at,
    make_input_df,
    pair,
    collect_sorted_rows,
    run_sql,
)

NAMES = [
    "SCORE_PAIRS",
    "LIVE_LEADERBOARD",
    "EPOCH_METRICS",
    "ENSEMBLE",
    "PREDICTION_MONITOR",
]


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def _write_input_batch(input_dir: Path, table: str, rows) -> None:
    staging_path = input_dir / "_arriving"
    pq.write_table(make_arrow_table(table, rows), staging_path)
    staging_path.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def _process_batch(job, input_dir: Path, *rows) -> list[tuple]:
    _write_input_batch(input_dir, job.table, rows)
    job.catch_up(str(input_dir))
    return collect_sorted_rows(job.result())


def _delete_last_commit(out_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(out_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", NAMES)
def test_out_of_order_rows_and_batch_replay_do_not_affect_result(
    spark, odd_dir, inbox, out_dir, name
):
    def create_job():
        pairs, model_cards = (
            read_table(spark, odd_dir, table)
            for table in ("sentence_pairs", "model_cards")
        )
        return {
            "SCORE_PAIRS": lambda: PairScoring(spark, out_dir, overlap_score()),
            "LIVE_LEADERBOARD": lambda: LiveLeaderboard(spark, out_dir, pairs),
            "EPOCH_METRICS": lambda: EpochMonitor(spark, out_dir),
            "ENSEMBLE": lambda: LiveEnsemble(
                spark, out_dir, get_member_weights(model_cards)
            ),
            "PREDICTION_MONITOR": lambda: PredictionMonitor(spark, out_dir),
        }[name]()

    rows = TABLES[create_job().table]
    _process_batch(create_job(), inbox, *rows[0::3])
    _process_batch(create_job(), inbox, *rows[1::3])
    _delete_last_commit(out_dir)
    _process_batch(create_job(), inbox, *rows[2::3])
    assert_same_rows(
        create_job().result().toArrow(),
        run_sql(getattr(streams_sql, f"STREAM_{name}"), odd_dir),
    )


@pytest.mark.parametrize("name", NAMES)
def test_interrupted_query_resumes_and_rerun_is_idempotent(
    spark, odd_dir, out_dir, monkeypatch, name
):
    query = getattr(streams, f"stream_{name.lower()}")
    original_catch_up = StreamJob.catch_up
    calls = []

    def interrupt_after_first_batch(job, folder):
        if calls:
            raise InterruptedError
        calls.append(original_catch_up(job, folder))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamJob, "catch_up", interrupt_after_first_batch)
        query(spark, odd_dir, out_dir)
    for _ in ("restart", "rerun"):
        expected = run_sql(getattr(streams_sql, f"STREAM_{name}"), odd_dir)
        assert_same_rows(query(spark, odd_dir, out_dir).toArrow(), expected)

    batches = [
        path.read_text().splitlines()[1:]
        for path in Path(out_dir, "checkpoint/sources/0").glob("[0-9]*")
    ]
    partitions_read = [
        {Path(json.loads(entry)["path"]).parent.name for entry in batch}
        for batch in batches
    ]
    assert sorted(partition for batch in partitions_read for partition in batch) == [
        f"delivery={i}" for i in range(3)
    ]


def test_backfill_resumes_across_runs(spark, out_dir):
    history = make_input_df(
        spark,
        "sentence_pairs",
        [pair(pair_no, "dev", "a", "b") for pair_no in range(9)],
    )
    results = (
        backfill(PairScoring(spark, out_dir, overlap_score()), history, stop_after=2)
        for _ in range(2)
    )
    assert [result.count() for result in results] == [6, 9]


def test_ensemble_prediction_is_published_updated_and_retracted(spark, inbox, out_dir):
    job = LiveEnsemble(spark, out_dir, {"a": 2.0, "b": 1.0})
    assert _process_batch(job, inbox, (1, "a", 7, 1.0, at(1))) == []
    assert _process_batch(job, inbox, (2, "b", 7, 4.0, at(2))) == [(7, 2.0, 2.0, at(2))]
    assert _process_batch(
        job, inbox, (3, "b", 7, 4.75, at(3)), (4, "a", 7, 9.0, at(0))
    ) == [(7, 2.25, 2.2, at(3))]
    assert _process_batch(job, inbox, (5, "a", 7, NAN, at(1))) == []
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_job_processes_live_files_after_backfill(spark, inbox, out_dir):
    history = [(1, "a", 7, 1.0, at(1)), (2, "a", 8, 2.0, at(1))]
    backfill(
        LiveEnsemble(spark, out_dir, {"a": 1.0, "b": 1.0}),
        make_input_df(spark, "model_predictions", history),
    )
    restarted_job = LiveEnsemble(spark, out_dir, {"a": 1.0, "b": 1.0})
    assert _process_batch(restarted_job, inbox, (3, "b", 7, 4.0, at(0))) == [
        (7, 2.5, 2.5, at(1))
    ]


def test_live_leaderboard_ignores_private_pairs_and_retracts_superseded_scores(
    spark, inbox, out_dir
):
    pairs = make_input_df(
        spark,
        "sentence_pairs",
        [pair(pair_no, "test", "a", "b", 1.0) for pair_no in (1, 2)],
    )
    (_, private_pair_no), (_, public_pair_no) = collect_sorted_rows(
        assign_boards(pairs), "board", "pair_no"
    )
    job = LiveLeaderboard(spark, out_dir, pairs)
    assert _process_batch(job, inbox, (1, "a", private_pair_no, 5.0, at(0))) == []
    assert _process_batch(job, inbox, (2, "a", public_pair_no, 3.04, at(0))) == [
        ("a", 1, 2.0, None, 1)
    ]
    assert _process_batch(job, inbox, (3, "a", public_pair_no, None, at(0))) == []


def test_running_job_scores_new_files_and_quarantines_null_sentences(
    spark, inbox, out_dir
):
    job = PairScoring(spark, out_dir, overlap_score())
    query = job.start(str(inbox), every="100 milliseconds")
    try:
        for row in (pair(1, "predict", "a b", "a"), pair(2, "dev", None, "b")):
            _write_input_batch(inbox, job.table, [row])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [(1, "00001", 2.5, 2.5)]
    assert collect_sorted_rows(job.quarantine()) == [(2, "00002", None, "b")]
