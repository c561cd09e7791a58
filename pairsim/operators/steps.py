"""Read the step log of training runs, which has one row per mini-batch with its logits and targets.

Row indexing scans its input twice, so steps are first deduplicated, pruned to the required columns and materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsim.functions.numbers import round_metric, finite_or_null, is_finite
from pairsim.functions.stats import absolute_error
from pairsim.operators import metrics
from pairsim.operators.batching import unbatch
from pairsim.operators.ordering import (
    sequence_order,
    with_row_index,
    with_running_totals,
    with_trailing_sums,
)
from pairsim.sources.scratch import materialize

EPOCH = ["run_id", "stage", "epoch"]
SMOOTHING_STEPS = 50


def deduplicate_steps(step_outputs: DataFrame) -> DataFrame:
    """Return one row per `step_no`, since the log may contain duplicates."""
    return step_outputs.dropDuplicates(["step_no"])


def get_labelled_steps(step_outputs: DataFrame) -> DataFrame:
    return deduplicate_steps(
        step_outputs.filter((F.col("stage") != "predict") & F.isnotnull("targets"))
    )


def explode_step_examples(steps: DataFrame) -> DataFrame:
    """Return one row per logit with `batch_pos` and `batch_rows`, replacing non-finite values with null."""
    exploded = steps.select("*", F.posexplode("logits").alias("batch_pos", "logit"))
    example_exprs = {
        "batch_rows": F.array_size("targets"),
        "prediction": finite_or_null("logit"),
        "label": finite_or_null(F.get("targets", F.col("batch_pos"))),
    }
    return exploded.withColumns(example_exprs).drop("logit", "logits", "targets")


def _compute_step_moments(step_outputs: DataFrame) -> DataFrame:
    return metrics.compute_moments(
        explode_step_examples(get_labelled_steps(step_outputs)),
        ["step_no", *EPOCH, "batch_rows"],
    )


def unbatch_predictions(step_outputs: DataFrame) -> DataFrame:
    """Return one row per logged example, indexed within its run, stage and epoch."""
    array_cols = {"prediction": "logits", "label": "targets"}
    steps = materialize(deduplicate_steps(step_outputs.drop("logged_at")), "steps")
    examples = unbatch(steps, array_cols, "step_no", by=EPOCH)
    return examples.select(
        *EPOCH,
        "row_idx",
        "step_no",
        *[finite_or_null(name).alias(name) for name in array_cols]
    )


def get_predict_steps(step_outputs: DataFrame) -> DataFrame:
    return deduplicate_steps(step_outputs.filter(F.col("stage") == "predict"))


def get_run_predictions(step_outputs: DataFrame) -> DataFrame:
    """Index each run's predict-stage logits, returning `run_id`, `row_idx`, `prediction` and the run's `n_predictions`."""
    order = sequence_order("step_no", after=["epoch"])
    steps = materialize(
        get_predict_steps(step_outputs).select("step_no", "run_id", "epoch", "logits"),
        "steps",
    )
    examples = unbatch(
        steps, {"logit": "logits"}, order, ["run_id"], total="n_predictions"
    )
    return examples.select(
        "run_id",
        "row_idx",
        finite_or_null("logit").alias("prediction"),
        "n_predictions",
    )


def count_predictions(step_outputs: DataFrame) -> DataFrame:
    batch_sizes = get_predict_steps(
        step_outputs.withColumn("size", F.array_size("logits")).drop("logits")
    )
    return batch_sizes.groupBy("run_id").agg(F.sum("size").alias("n_predictions"))


def batch_metrics(step_outputs: DataFrame) -> DataFrame:
    """Compute loss and correlation for each labelled step, indexed within its run, stage and epoch."""
    step_metrics = materialize(
        _compute_step_moments(step_outputs).select(
            "step_no", *EPOCH, "n", "l1", "pearson"
        ),
        "steps",
    )
    steps = with_row_index(step_metrics, "step_no", by=EPOCH, name="batch_id")
    return steps.select(
        "step_no", *EPOCH, "batch_id", F.col("n").cast("int"), "l1", "pearson"
    )


def compute_epoch_metrics(step_outputs: DataFrame) -> DataFrame:
    """Compute the reported and exact metrics for each run, stage and epoch."""
    steps = _compute_step_moments(step_outputs).withColumn(
        "skipped", F.col("batch_rows") - F.col("n")
    )
    return metrics.aggregate_epoch_metrics(steps, EPOCH, sums=["skipped"])


def compute_loss_curve(
    step_outputs: DataFrame, smoothing_steps: int = SMOOTHING_STEPS
) -> DataFrame:
    """Compute each run's training loss per step and smoothed over the trailing `smoothing_steps`."""
    examples = explode_step_examples(
        get_labelled_steps(step_outputs.filter(F.col("stage") == "train"))
    )
    steps = examples.groupBy("step_no", "run_id", "epoch", "batch_rows").agg(
        F.sum(absolute_error()).alias("error"), F.count(absolute_error()).alias("n")
    )
    weights = {"global_step": F.lit(1), "seen_before": "batch_rows"}
    order = sequence_order("step_no", after=["epoch"])
    indexed_steps = with_running_totals(
        materialize(steps, "steps"), weights, order, by=["run_id"]
    )
    sums = {"recent_error": "error", "recent_n": "n"}
    return with_trailing_sums(
        indexed_steps, sums, "global_step", smoothing_steps, by=["run_id"]
    ).select(
        "run_id",
        "global_step",
        "epoch",
        F.try_divide("error", "n").alias("train_loss"),
        F.try_divide("recent_error", "recent_n").alias("smoothed_loss"),
        (F.col("seen_before") + F.col("batch_rows")).alias("examples_seen"),
    )


def rank_runs(training_runs: DataFrame, step_outputs: DataFrame) -> DataFrame:
    """Rank runs by the dev correlation of their best epoch. Test metrics are reported but do not affect the rank."""
    examples = explode_step_examples(
        get_labelled_steps(step_outputs.filter(F.col("stage").isin("dev", "test")))
    )
    is_dev = F.col("stage") == "dev"
    # Evaluate dev per epoch, and test over all of a run's steps.
    scores = metrics.evaluate(
        examples.withColumn("epoch", F.when(is_dev, F.col("epoch"))), EPOCH
    )
    epoch_sort_key = F.when(
        is_dev & is_finite("pearson"),
        F.struct(round_metric("pearson"), -F.col("epoch")),
    )
    dev_metrics = F.expr(
        "struct(epoch AS best_epoch, pearson AS dev_pearson, l1 AS dev_l1)"
    )
    run_metrics = scores.groupBy("run_id").agg(
        F.max_by(dev_metrics, epoch_sort_key).alias("dev"),
        F.max(F.when(~is_dev, F.col("pearson"))).alias("test_pearson"),
    )
    runs = training_runs.join(run_metrics, "run_id", "left").select(
        "run_id", "model_name", "batch_size", "learning_rate", "dev.*", "test_pearson"
    )
    # An unpartitioned window is safe here because there is only one row per run.
    rank_window = Window.orderBy(
        round_metric("dev_pearson").desc_nulls_last(), "run_id"
    )
    return runs.withColumn("place", F.row_number().over(rank_window))
