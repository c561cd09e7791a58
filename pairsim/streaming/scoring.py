"""Streaming jobs that score sentence pairs and ensemble predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pairsim.defaults import TEXT_COLUMNS
from pairsim.operators.ensemble import Weights, ensemble
from pairsim.operators.pairs import is_complete
from pairsim.operators.scoring import Scorer, score_pairs
from pairsim.operators.submission import round_scores
from pairsim.sources import files
from pairsim.sources.keyed_table import KeyedTable
from pairsim.streaming.base import StreamJob


class PairScoring(StreamJob):
    """Appends each incoming pair's score to `out_dir/scores` exactly once.

    Pairs with a null sentence are written, with their text, to `status=quarantined`. Scored and quarantined
    rows share one file sink, so each micro-batch commits them atomically.
    """

    table = "sentence_pairs"
    schema = (
        "pair_no BIGINT, id STRING, prediction DOUBLE, target DOUBLE, "
        "sentence_1 STRING, sentence_2 STRING, status STRING"
    )

    def __init__(self, spark: SparkSession, out_dir: str, scorer: Scorer):
        super().__init__(spark, out_dir)
        self.scorer = scorer
        self.path = f"{out_dir}/scores"

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        scored_df = round_scores(score_pairs(arrivals, self.scorer)).select(
            "pair_no",
            "id",
            "prediction",
            "target",
            *[F.when(~is_complete(), F.col(name)).alias(name) for name in TEXT_COLUMNS],
            F.when(is_complete(), "scored").otherwise("quarantined").alias("status"),
        )
        return (
            scored_df.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self.path)
        )

    def _with_status(self, status: str) -> DataFrame:
        output_paths = [self.path] if files.children(self.spark, self.path) else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*output_paths)
            .filter(F.col("status") == status)
        )

    def result(self) -> DataFrame:
        return self._with_status("scored").select(
            "pair_no", "id", "prediction", "target"
        )

    def quarantine(self) -> DataFrame:
        return self._with_status("quarantined").select("pair_no", "id", *TEXT_COLUMNS)


class LiveEnsemble(StreamJob):
    """Publishes a pair's ensemble score once all models have scored it. Later predictions update or retract it.

    State holds each model's latest row per pair. Each micro-batch upserts only the pairs it updated. Incomplete
    or retracted pairs are stored with a null prediction and excluded from the result.
    """

    table = "model_predictions"

    def __init__(self, spark: SparkSession, out_dir: str, weights: Weights):
        super().__init__(spark, out_dir)
        self.weights = weights
        schema = "pair_no BIGINT, prediction DOUBLE, target DOUBLE, as_of TIMESTAMP, batch_id BIGINT"
        self.scores = KeyedTable(
            spark, f"{out_dir}/scores", schema, ["pair_no"], ["batch_id"]
        )

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        def upsert_scores(updates_df: DataFrame, batch_id: int) -> None:
            self.scores.merge(
                updates_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            )

        prediction = F.when(F.array_size("missing") == 0, F.col("weighted_mean")).alias(
            "prediction"
        )
        ensemble_df = round_scores(
            ensemble(arrivals, self.weights).select("pair_no", prediction, "as_of")
        )
        return ensemble_df.writeStream.outputMode("update").foreachBatch(upsert_scores)

    def result(self) -> DataFrame:
        return self.scores.read().filter(F.isnotnull("prediction")).drop("batch_id")
