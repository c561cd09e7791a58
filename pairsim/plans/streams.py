"""Queries that replay a stored table through a streaming job in three increments, restarting between them."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.functions.features import overlap_score
from pairsim.operators.ensemble import get_member_weights
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table
from pairsim.streaming.base import StreamJob, backfill
from pairsim.streaming.leaderboard import LiveLeaderboard
from pairsim.streaming.monitors import EpochMonitor, PredictionMonitor
from pairsim.streaming.scoring import LiveEnsemble, PairScoring


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(job, read_table(job.spark, data_dir, job.table))


def stream_score_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score pairs by word overlap as they arrive, appending each result exactly once."""
    return _run_backfill(
        PairScoring(spark, resolve_output_folder(spark, out_dir), overlap_score()),
        data_dir,
    )


def stream_live_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the public leaderboard as predictions arrive."""
    pairs = read_table(spark, data_dir, "sentence_pairs")
    return _run_backfill(
        LiveLeaderboard(spark, resolve_output_folder(spark, out_dir), pairs), data_dir
    )


def stream_epoch_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor active training runs, updating per-epoch loss and correlation as batches are logged."""
    return _run_backfill(
        EpochMonitor(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a pair's ensemble score once all members have scored it, and update it on new predictions."""
    weights = get_member_weights(read_table(spark, data_dir, "model_cards"))
    return _run_backfill(
        LiveEnsemble(spark, resolve_output_folder(spark, out_dir), weights), data_dir
    )


def stream_prediction_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each model's daily predictions for drift and non-finite or out-of-range values."""
    return _run_backfill(
        PredictionMonitor(spark, resolve_output_folder(spark, out_dir)), data_dir
    )
