"""Streaming monitors that aggregate a growing log into a small report, overwritten after every micro-batch."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pairsim.defaults import MAX_SCORE
from pairsim.functions.numbers import finite_or_null
from pairsim.functions.stats import (
    absolute_error,
    correlation,
    mean_absolute_error,
    precise,
)
from pairsim.operators.steps import EPOCH, get_labelled_steps, explode_step_examples
from pairsim.sources.commits import TableCommitLog
from pairsim.streaming.base import StreamJob, deduplicate_within_batches

SECONDS_PER_DAY = 86_400


class Monitor(StreamJob):
    """Maintains a low-cardinality aggregate of all input so far in `out_dir/report`."""

    schema: str

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.reports = TableCommitLog(spark, f"{out_dir}/report", self.schema)

    @abstractmethod
    def summarize(self, log_df: DataFrame) -> DataFrame:
        """Build the report from a streaming or batch DataFrame."""

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        stream_writer = self.summarize(
            deduplicate_within_batches(arrivals, key=arrivals.columns[:1])
        ).writeStream.outputMode("complete")
        return stream_writer.foreachBatch(
            lambda report_df, batch_id: self.reports.replace(report_df)
        )

    def result(self) -> DataFrame:
        return self.reports.read_last()


class EpochMonitor(Monitor):
    """Reports loss and exact correlation per run, stage and epoch. Duplicate steps are dropped, however late."""

    table = "step_outputs"
    schema = (
        "run_id BIGINT, stage STRING, epoch INT, n_batches BIGINT, n BIGINT, l1 DOUBLE, pearson DOUBLE, "
        "last_logged_at TIMESTAMP"
    )

    def summarize(self, log_df: DataFrame) -> DataFrame:
        return (
            explode_step_examples(get_labelled_steps(log_df))
            .groupBy(*EPOCH)
            .agg(
                F.count_if(F.col("batch_pos") == 0).alias("n_batches"),
                F.count(absolute_error()).alias("n"),
                mean_absolute_error().alias("l1"),
                precise(correlation).alias("pearson"),
                F.max("logged_at").alias("last_logged_at"),
            )
        )


class PredictionMonitor(Monitor):
    """Reports non-finite and out-of-range counts and score statistics per model and UTC day, including past days."""

    table = "model_predictions"
    schema = (
        "model STRING, scored_day DATE, n BIGINT, not_finite BIGINT, off_scale BIGINT, "
        "mean_prediction DOUBLE, lowest DOUBLE, highest DOUBLE"
    )

    def summarize(self, log_df: DataFrame) -> DataFrame:
        utc_date = F.date_from_unix_date(
            F.floor(F.unix_seconds("scored_at") / SECONDS_PER_DAY).cast("int")
        )
        score = finite_or_null("prediction").cast("double")
        return (
            log_df.dropDuplicates(["prediction_no"])
            .groupBy("model", utc_date.alias("scored_day"))
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.isnull(score)).alias("not_finite"),
                F.count_if(~score.between(0, MAX_SCORE)).alias("off_scale"),
                F.avg(score).alias("mean_prediction"),
                F.min(score).alias("lowest"),
                F.max(score).alias("highest"),
            )
        )
