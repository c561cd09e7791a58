"""Streaming job that updates the public leaderboard as predictions arrive.

A new prediction may replace an old one, which a running aggregate cannot retract. State therefore holds the
latest prediction per pair, in blocks of consecutive pair numbers. Each micro-batch recomputes moments only
for the blocks it updated, and the standings are computed by merging one row of moments per block.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pairsim.functions.numbers import finite_or_null, round_score
from pairsim.operators.leaderboard import get_board_labels
from pairsim.operators.metrics import (
    MOMENTS_SCHEMA,
    model_ranking_order,
    merge_moments,
    compute_moments,
)
from pairsim.operators.predictions import KEY, VERSION_COLUMNS
from pairsim.sources.commits import TableCommitLog
from pairsim.sources.keyed_table import KeyedTable
from pairsim.sources.scratch import temporary_scratch
from pairsim.streaming.base import StreamJob, deduplicate_within_batches

BLOCK_KEY = ["model", "block"]

# A block spans 4,096 pair numbers, which bounds its state at 160 KB.
BLOCK_BITS = 12

# Layout of one pair's entry in a block's state. The field order sorts each pair's latest entry last.
ENTRY_DTYPE = np.dtype(
    [
        ("pair_no", "<i8"),
        ("scored_at", "<i8"),
        ("prediction_no", "<i8"),
        ("prediction", "<f8"),
        ("label", "<f8"),
    ]
)


def _upsert_latest_predictions(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert incoming rows into a block's state and emit the latest prediction for each of its pairs."""
    entries = np.frombuffer(state.get[0] if state.exists else b"", ENTRY_DTYPE)
    for pdf in arrivals:
        new_entries = np.rec.fromarrays(
            [pdf[name] for name in ENTRY_DTYPE.names], dtype=ENTRY_DTYPE
        )
        entries = np.sort(np.concatenate([entries, new_entries]))
        entries = entries[np.append(np.diff(entries["pair_no"]) != 0, True)]
    state.update((entries.tobytes(),))
    yield pd.DataFrame(
        {
            **dict(zip(BLOCK_KEY, key)),
            "prediction": entries["prediction"],
            "label": entries["label"],
        }
    )


class LiveLeaderboard(StreamJob):
    """Overwrites `out_dir/standings` after each micro-batch. Private pairs are excluded from state and output."""

    table = "model_predictions"

    def __init__(self, spark: SparkSession, out_dir: str, pairs: DataFrame):
        super().__init__(spark, out_dir)
        self.pairs = pairs
        self.labels = TableCommitLog(
            spark, f"{out_dir}/public_labels", "pair_no BIGINT, label DOUBLE"
        )
        schema = f"model STRING, block BIGINT, {MOMENTS_SCHEMA}, batch_id BIGINT"
        self.blocks = KeyedTable(
            spark, f"{out_dir}/blocks", schema, BLOCK_KEY, ["batch_id"]
        )
        schema = "model STRING, n BIGINT, l1 DOUBLE, pearson DOUBLE, place INT"
        self.standings = TableCommitLog(spark, f"{out_dir}/standings", schema)

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        # Select and store the public split once, so that a restart scores the same pairs.
        if not self.labels.finished():
            self.labels.append(
                get_board_labels(self.pairs)
                .where(F.col("board") == "public")
                .drop("board")
            )
        public_df = deduplicate_within_batches(arrivals, KEY, VERSION_COLUMNS).join(
            self.labels.read(), "pair_no"
        )
        entries_df = public_df.withColumns(
            {
                "block": F.shiftright("pair_no", BLOCK_BITS),
                "scored_at": F.unix_micros("scored_at"),
                "prediction": round_score(finite_or_null("prediction")),
            }
        )
        updates_df = entries_df.groupBy(*BLOCK_KEY).applyInPandasWithState(
            _upsert_latest_predictions,
            outputStructType="model STRING, block BIGINT, prediction DOUBLE, label DOUBLE",
            stateStructType="entries BINARY",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(self._publish)

    @temporary_scratch()
    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        self.blocks.merge(
            compute_moments(updates_df, BLOCK_KEY).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            )
        )
        # An unpartitioned window is safe here because there is only one row per model.
        rank = F.row_number().over(Window.orderBy(*model_ranking_order(), "model"))
        self.standings.replace(
            merge_moments(self.blocks.read(), ["model"]).withColumn("place", rank)
        )

    def result(self) -> DataFrame:
        return self.standings.read_last()
