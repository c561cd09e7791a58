"""Queries on training run logs."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.operators import steps
from pairsim.sources.tables import read_table


def unbatch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten logged mini-batches into one row per example, indexed in the original order."""
    return steps.unbatch_predictions(read_table(spark, data_dir, "step_outputs"))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and correlation of each logged mini-batch."""
    return steps.batch_metrics(read_table(spark, data_dir, "step_outputs"))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's batch-averaged metrics and overall correlation."""
    return steps.compute_epoch_metrics(read_table(spark, data_dir, "step_outputs"))


def train_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-step training loss and its 50-step moving average."""
    return steps.compute_loss_curve(read_table(spark, data_dir, "step_outputs"))


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs and their hyperparameters by the dev correlation of their best epoch."""
    return steps.rank_runs(
        read_table(spark, data_dir, "training_runs"),
        read_table(spark, data_dir, "step_outputs"),
    )
