"""Queries that upsert, validate, blend and weight predictions from multiple models."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.jobs import publishing
from pairsim.models import stacking
from pairsim.operators import comparison, ensemble, predictions
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table
from pairsim.streaming.base import DEFAULT_NUM_BATCHES, assign_batch_number


def _read_predictions_and_weights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    weights = ensemble.get_member_weights(read_table(spark, data_dir, "model_cards"))
    return read_table(spark, data_dir, "model_predictions"), weights


def _read_labelled_member_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    prediction_log, weights = _read_predictions_and_weights(spark, data_dir)
    pairs = read_table(spark, data_dir, "sentence_pairs")
    return ensemble.get_labelled_scores(
        prediction_log, list(weights), pairs, "dev", "test"
    ), list(weights)


def upsert_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the prediction log, batch by batch, into a table of the latest score per model and pair."""
    prediction_log = read_table(spark, data_dir, "model_predictions")
    table = publishing.PredictionTable(spark, resolve_output_folder(spark, out_dir))
    batch_column = assign_batch_number(prediction_log, "prediction_no")
    for batch_number in range(DEFAULT_NUM_BATCHES):
        table.merge(prediction_log.filter(batch_column == batch_number))
    table.compact()
    return table.read().select(
        "model", "pair_no", "prediction_no", "scored_at", "prediction"
    )


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before blending that each model scored every pair exactly once."""
    table_names = ("model_predictions", "model_cards", "sentence_pairs")
    return predictions.prediction_coverage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between models to help select diverse ensemble members."""
    return comparison.model_agreement(read_table(spark, data_dir, "model_predictions"))


def calibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's unbounded scores to the label scale using isotonic regression fitted on the dev split."""
    prediction_log, pairs = (
        read_table(spark, data_dir, name)
        for name in ("model_predictions", "sentence_pairs")
    )
    scores = publishing.publish_calibrated(
        prediction_log, pairs, resolve_output_folder(spark, out_dir)
    )
    return scores.selectExpr(
        "model", "pair_no", "split", "float(prediction) AS prediction", "calibrated"
    )


def calibrated_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the weighted mean of the members' calibrated scores alongside that of their raw scores."""
    pairs = read_table(spark, data_dir, "sentence_pairs")
    output_folder = resolve_output_folder(spark, out_dir)
    return publishing.publish_calibrated_ensemble(
        *_read_predictions_and_weights(spark, data_dir), pairs, output_folder
    )


def ensemble_mean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the unweighted and weighted means of the members' predictions for each pair."""
    blended = publishing.publish_ensemble(
        *_read_predictions_and_weights(spark, data_dir),
        resolve_output_folder(spark, out_dir)
    )
    return blended.select("pair_no", "plain_mean", "weighted_mean", "lowest", "highest")


def ensemble_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the members' weighted mean as a submission."""
    pairs, template = (
        read_table(spark, data_dir, name)
        for name in ("sentence_pairs", "submission_template")
    )
    output_folder = resolve_output_folder(spark, out_dir)
    submission = publishing.submit_ensemble(
        *_read_predictions_and_weights(spark, data_dir), pairs, template, output_folder
    )
    return submission.select("slot_no", "id", "pair_no", "n_models", "target")


def ensemble_runs_by_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the training runs' predictions into one submission, aligning them by row position as they have no ids."""
    steps, template = (
        read_table(spark, data_dir, name)
        for name in ("step_outputs", "submission_template")
    )
    submission = publishing.submit_run_average(
        steps, template, resolve_output_folder(spark, out_dir)
    )
    return submission.select("slot_no", "id", "n_runs", "target")


def ensemble_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each member's contribution to the ensemble with a leave-one-out ablation."""
    return ensemble.evaluate_ablation(
        *_read_predictions_and_weights(spark, data_dir),
        read_table(spark, data_dir, "sentence_pairs")
    )


def greedy_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten rounds of greedy ensemble selection, each adding the member that minimizes dev loss."""
    return stacking.fit_greedy_ensemble(*_read_labelled_member_scores(spark, data_dir))


def fit_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the members' weights on the dev labels instead of setting them manually."""
    return stacking.fit_ensemble_weights(*_read_labelled_member_scores(spark, data_dir))
