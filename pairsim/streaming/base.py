"""Base class and helpers for running and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pairsim.session import (
    SHUFFLE_PARTITIONS_KEY,
    cores,
    get_shuffle_partitions,
    temporary_settings,
)
from pairsim.sources import files
from pairsim.sources.commits import CommitLog
from pairsim.sources.tables import SCHEMAS

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Late rows must never be dropped, so there is no watermark and state grows with the input. State is
# therefore kept on disk in RocksDB, with changelog checkpointing.
STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_BYTES_PER_BATCH = 64 * 2**30
DEFAULT_NUM_BATCHES = 3

# Bytes of historical data per state partition in a backfill. The partition count is raised to at least
# one per core, then capped at the session's shuffle partitions.
BYTES_PER_STATE_PARTITION = 32 * 2**20


class StreamJob(ABC):
    """Streaming job over one input table. Restarts resume from the progress and state in `out_dir/checkpoint`."""

    table: str

    # Fixed on first start, so size it for the stream's lifetime. Defaults to the session's shuffle partitions.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    @abstractmethod
    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink for the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed micro-batch."""

    def start(self, input_dir: str, every: str | None = None) -> StreamingQuery:
        """Start streaming from `input_dir`, with trigger interval `every` (e.g. '1 minute') or else `availableNow`."""
        arrivals = (
            self.spark.readStream.schema(SCHEMAS[self.table])
            .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
            # By default, Spark silently skips files more than a week older than the newest one.
            .option("maxFileAge", "36500d")
            .parquet(input_dir, recursiveFileLookup=True)
        )
        writer = self.writer(arrivals).option(
            "checkpointLocation", f"{self.out_dir}/checkpoint"
        )
        partition_conf = (
            {SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with temporary_settings(self.spark, STATE_SETTINGS), temporary_settings(
            self.spark, partition_conf, keep_chosen=False
        ):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, input_dir: str) -> None:
        """Process the files added since the last run, then stop."""
        self.start(input_dir).awaitTermination()


def deduplicate_within_batches(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest row per key, ordered by `version_cols`, within each Arrow batch of each task.

    Stateful operators have no partial aggregation. This map-side deduplication replaces it, reducing the rows
    for a hot key before they are shuffled to the single task that holds the key's state.
    """

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(name, "ascending") for name in version_cols])
                if version_cols
                else batch
            )
            indexed_keys = pa.table(
                {
                    **{name: sorted_batch[name] for name in key},
                    "row": np.arange(len(sorted_batch)),
                }
            )
            yield sorted_batch.take(
                indexed_keys.group_by(key, use_threads=False)
                .aggregate([("row", "max")])["row_max"]
                .to_numpy()
            )

    return df.mapInArrow(keep_latest, df.schema)


def assign_batch_number(
    df: DataFrame, order_col: str, n_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return each row's batch index, splitting `order_col` into `n_batches` ranges by approximate quantiles."""
    quantiles = [index / n_batches for index in range(1, n_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((F.col(order_col) > bound).cast("int") for bound in upper_bounds[:-1]),
        F.lit(0),
    )


def backfill(
    job: StreamJob,
    history_df: DataFrame,
    n_batches: int = DEFAULT_NUM_BATCHES,
    stop_after: int | None = None,
) -> DataFrame:
    """Backfill a streaming job from a stored table and return the job's result.

    The first call stages the table in the job's folder, split into batches by its first column. Batches move to
    `out_dir/inbox` one at a time, with a query restart between them, so later calls process only the remainder.
    `stop_after` limits the number of batches moved by this call.
    """
    spark = history_df.sparkSession
    input_dir = f"{job.out_dir}/inbox"
    staging_log = CommitLog(spark, f"{job.out_dir}/backfill")
    if not staging_log.finished():
        batched_df = history_df.withColumn(
            "delivery",
            assign_batch_number(history_df, history_df.columns[0], n_batches),
        )
        with staging_log.attempt(0) as attempt_dir:
            batched_df.write.partitionBy("delivery").parquet(attempt_dir)
    staging_dir = staging_log.finished()[0]
    if not job.state_partitions:
        target_partitions = (
            files.get_file_count_and_size(spark, staging_dir)[1]
            // BYTES_PER_STATE_PARTITION
        )
        job.state_partitions = min(
            max(target_partitions, cores(spark)), get_shuffle_partitions(spark)
        )

    files.make_folder(spark, input_dir)
    # A previous run may have stopped between moving a batch and processing it. The checkpoint skips processed files.
    if files.children(spark, input_dir):
        job.catch_up(input_dir)
    for name in [
        name
        for name in files.children(spark, staging_dir)
        if name.startswith("delivery=")
    ][:stop_after]:
        files.move(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
        job.catch_up(input_dir)
    return job.result()
