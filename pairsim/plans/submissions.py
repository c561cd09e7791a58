"""Queries for scoring pairs and for filling and validating the submission template."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.functions.features import overlap_score
from pairsim.jobs import inference, publishing
from pairsim.operators import submission
from pairsim.sources.line_archive import restore_files
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table


def _read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submission_template")


def inference_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the predict split's input files by word overlap and write the filled template."""
    paths = restore_files(
        read_table(spark, data_dir, "csv_lines"), ["predict", "template"]
    )
    output_folder = resolve_output_folder(spark, out_dir)
    return inference.run_inference(
        spark, overlap_score(), paths["predict"], paths["template"], output_folder
    )


def resume_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the backlog in two runs, with the second resuming where the first stopped."""
    pairs = read_table(spark, data_dir, "sentence_pairs")
    output_folder = resolve_output_folder(spark, out_dir)
    inference.score_backlog(pairs, overlap_score(), output_folder, stop_after=1)
    return inference.score_backlog(pairs, overlap_score(), output_folder)


def submission_from_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a submission from each run's logged predict batches, rejecting incomplete runs."""
    steps = read_table(spark, data_dir, "step_outputs")
    submissions = publishing.submit_runs(
        steps, _read_template(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return submissions.select("run_id", "slot_no", "id", "target")


def fill_submission_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the template by id for each logged model, with a status explaining any unfilled row."""
    pairs = read_table(spark, data_dir, "sentence_pairs")
    predictions = read_table(spark, data_dir, "model_predictions")
    return submission.fill_by_id(_read_template(spark, data_dir), pairs, predictions)


def template_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows where filling the template by position would assign a score to the wrong id."""
    return submission.find_template_mismatches(
        _read_template(spark, data_dir), read_table(spark, data_dir, "sentence_pairs")
    )
