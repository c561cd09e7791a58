"""Queries that evaluate scorers and logged model predictions against the labels."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.defaults import LABELLED_SPLITS
from pairsim.functions.features import overlap_score
from pairsim.jobs.publishing import publish_standings
from pairsim.operators import bootstrap, comparison, metrics
from pairsim.operators import leaderboard as boards
from pairsim.operators.batching import make_batches
from pairsim.operators.ordering import with_row_index
from pairsim.operators.pairs import usable
from pairsim.operators.predictions import get_labelled_predictions
from pairsim.operators.scoring import score_pairs
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table


def _read_predictions_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_predictions"), read_table(
        spark, data_dir, "sentence_pairs"
    )


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    return get_labelled_predictions(
        *_read_predictions_and_pairs(spark, data_dir), *splits
    )


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the word-overlap scorer on each labelled split, with overall and batch-averaged correlation."""
    pairs = usable(
        read_table(spark, data_dir, "sentence_pairs", spread=True), *LABELLED_SPLITS
    )
    batched = make_batches(
        with_row_index(score_pairs(pairs, overlap_score()), "pair_no", by=["split"])
    )
    return metrics.evaluate_in_batches(batched, by=["split"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models on the dev and test splits."""
    return comparison.compare_models(*_read_predictions_and_pairs(spark, data_dir))


def scale_up_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the improvement of larger models over smaller ones on the same dev pairs."""
    predictions, pairs = _read_predictions_and_pairs(spark, data_dir)
    return comparison.scale_up_gains(
        predictions, read_table(spark, data_dir, "model_cards"), pairs
    )


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's dev error by text source and label band, with totals."""
    return comparison.error_slices(_read_labelled_predictions(spark, data_dir, "dev"))


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 dev pairs with the largest absolute error for each model."""
    return comparison.worst_errors(_read_labelled_predictions(spark, data_dir, "dev"))


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's error quantiles to show the typical and tail errors that mean loss hides."""
    return comparison.compute_error_quantiles(
        _read_labelled_predictions(spark, data_dir, "dev", "test")
    )


def batch_pearson_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch-averaged and overall Pearson correlation across batch sizes and row orders."""
    return comparison.batch_pearson_gap(
        _read_labelled_predictions(spark, data_dir, "dev")
    )


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Spearman rank correlation, which is independent of the prediction scale."""
    return comparison.rank_correlation(
        _read_labelled_predictions(spark, data_dir, "dev", "test")
    )


def pearson_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's dev correlation to distinguish gains from noise."""
    return bootstrap.bootstrap_pearson_interval(
        _read_labelled_predictions(spark, data_dir, "dev")
    )


def public_private_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the test pairs into equal public and private halves."""
    assignments = boards.assign_boards(read_table(spark, data_dir, "sentence_pairs"))
    return assignments.select("pair_no", "id", "draw_no", "board")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the word-overlap baseline on the public and private halves of the test set."""
    return boards.holdout_scores(
        score_pairs(read_table(spark, data_dir, "sentence_pairs"), overlap_score())
    )


def leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the public and private leaderboards, evaluating each model on its rounded predictions."""
    return publish_standings(
        *_read_predictions_and_pairs(spark, data_dir),
        resolve_output_folder(spark, out_dir)
    )


def leaderboard_shakeup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's change in rank and correlation from the public to the private leaderboard."""
    return boards.compute_shakeup(
        boards.standings(*_read_predictions_and_pairs(spark, data_dir))
    )
