"""Jobs that publish submissions, ensemble scores and leaderboard standings from logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.functions.numbers import finite_or_null
from pairsim.models.calibration import calibrate, fit_calibration
from pairsim.operators.ensemble import (
    Weights,
    blend_calibrated_scores,
    evaluate_calibration,
    ensemble,
)
from pairsim.operators.leaderboard import standings
from pairsim.operators.pairs import filter_labelled
from pairsim.operators.predictions import KEY, VERSION_COLUMNS, get_latest_predictions
from pairsim.operators.steps import count_predictions, get_run_predictions
from pairsim.operators.submission import (
    fill_submission,
    index_predict_pairs,
    index_template_rows,
    round_scores,
    write_submission,
)
from pairsim.sources.keyed_table import KeyedTable
from pairsim.sources.scratch import materialize, temporary_scratch
from pairsim.sources.sinks import write_table
from pairsim.sources.tables import SCHEMAS


class PredictionTable(KeyedTable):
    """The latest score per model and pair. Non-finite values are stored as null and still overwrite older scores."""

    def __init__(self, spark: SparkSession, path: str, **layout: int):
        super().__init__(
            spark, path, SCHEMAS["model_predictions"], KEY, VERSION_COLUMNS, **layout
        )

    def merge(self, updates: DataFrame) -> None:
        super().merge(updates.withColumn("prediction", finite_or_null("prediction")))


def publish_calibrated(log: DataFrame, pairs: DataFrame, out_dir: str) -> DataFrame:
    """Fit each model's calibration to the dev labels, and apply it to its latest predictions for all known pairs.

    The calibrations are saved to `out_dir/calibration`; pass that table to `calibrate` to apply them to later scores.
    """
    scores = materialize(
        get_latest_predictions(log).join(
            pairs.select("pair_no", "split", "label"), "pair_no"
        ),
        "scores",
    )
    calibrations = write_table(
        fit_calibration(filter_labelled(scores, "dev")), f"{out_dir}/calibration"
    )
    return calibrate(scores.drop("label"), calibrations)


@temporary_scratch()
def publish_calibrated_ensemble(
    log: DataFrame, weights: Weights, pairs: DataFrame, out_dir: str
) -> DataFrame:
    """Calibrate each model on dev before blending, so that no model's scale or outliers skew the mean.

    Models without a labelled dev score cannot be calibrated and are excluded. Writes and returns `out_dir/blend`, and
    compares it with the uncalibrated blend in `out_dir/gain`. Use the test split of that comparison, since the
    calibrations were fitted on dev.
    """
    scores = publish_calibrated(
        log.filter(F.col("model").isin(*weights)), pairs, out_dir
    )
    blended = write_table(blend_calibrated_scores(scores, weights), f"{out_dir}/blend")
    write_table(evaluate_calibration(blended, pairs), f"{out_dir}/gain")
    return blended


def publish_ensemble(log: DataFrame, weights: Weights, out_dir: str) -> DataFrame:
    """Write the ensemble scores to `out_dir/ensemble`, and return the pairs scored by every model.

    Pairs scored by only some models are written under `complete=false`, with the other models listed in `missing`.
    """
    blended = ensemble(log, weights).withColumn(
        "complete", F.array_size("missing") == 0
    )
    stored = write_table(blended, f"{out_dir}/ensemble", partition_by=["complete"])
    return stored.filter("complete").drop("complete", "missing")


def submit_ensemble(
    log: DataFrame,
    weights: Weights,
    pairs: DataFrame,
    template: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Submit the weighted mean of the available model predictions for each predict pair.

    Writes `out_dir/submission`, and lists each (pair, model) without a prediction in `out_dir/gaps`.
    """
    blended = index_predict_pairs(pairs).join(ensemble(log, weights), "pair_no", "left")
    scores = round_scores(blended, col="weighted_mean").select(
        "row_idx",
        "pair_no",
        F.coalesce("n_models", F.lit(0)).alias("n_models"),
        "target",
        F.coalesce("missing", F.lit(list(weights))).alias("missing"),
    )
    submission = fill_submission(index_template_rows(template), scores)
    write_table(
        submission.select("pair_no", F.explode("missing").alias("model")),
        f"{out_dir}/gaps",
    )
    write_submission(submission, f"{out_dir}/submission")
    return submission.drop("missing")


def _filter_complete_runs(
    step_outputs: DataFrame, template: DataFrame, out_dir: str
) -> DataFrame:
    """The predictions of runs with one for each template row. Other runs go to `out_dir/refused_runs`."""
    n_expected = template.count()
    rejected_runs = count_predictions(step_outputs).filter(
        F.col("n_predictions") != n_expected
    )
    write_table(
        rejected_runs.withColumn("n_slots", F.lit(n_expected).cast("long")),
        f"{out_dir}/refused_runs",
    )
    return get_run_predictions(step_outputs).filter(
        F.col("n_predictions") == n_expected
    )


def submit_runs(
    step_outputs: DataFrame, template: DataFrame, out_dir: str
) -> DataFrame:
    """Write each complete run's logged predictions to `out_dir/submissions/run_id=<run>`."""
    scores = round_scores(
        _filter_complete_runs(step_outputs, template, out_dir)
    ).select("run_id", "row_idx", "target")
    submissions = materialize(
        index_template_rows(template.drop("target")).join(scores, "row_idx"), "filled"
    )
    write_submission(submissions, f"{out_dir}/submissions", partition_by=["run_id"])
    return submissions


def submit_run_average(
    step_outputs: DataFrame, template: DataFrame, out_dir: str
) -> DataFrame:
    """Average the complete runs' finite predictions by row index, and write `out_dir/submission`."""
    means = (
        _filter_complete_runs(step_outputs, template, out_dir)
        .groupBy("row_idx")
        .agg(
            F.count("prediction").alias("n_runs"),
            F.avg("prediction").alias("prediction"),
        )
    )
    joined = (
        index_template_rows(template)
        .join(means, "row_idx", "left")
        .fillna({"n_runs": 0})
    )
    submission = materialize(round_scores(joined).drop("prediction"), "filled")
    write_submission(submission, f"{out_dir}/submission")
    return submission


@temporary_scratch()
def publish_standings(log: DataFrame, pairs: DataFrame, out_dir: str) -> DataFrame:
    """Write the two leaderboards to separate partitions of `out_dir/standings`, so one can be kept private."""
    return write_table(
        standings(log, pairs), f"{out_dir}/standings", partition_by=["board"]
    )
