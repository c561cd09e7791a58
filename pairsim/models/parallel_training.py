"""Distributed fine-tuning of token vectors with local updates and parameter averaging (McDonald et al., 2010).

An epoch's mini-batches are assigned to shards round-robin. Each task trains a copy of the optimizer on one shard, and
Spark averages the copies, including their moment estimates. Averaging every `sync_steps` steps limits drift regardless
of epoch size. A shard depends only on the data and the settings, so a failed task can be retried safely.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.arrays import from_matrix, create_local_dataframe, to_matrix
from pairsim.defaults import SEED
from pairsim.functions.draws import Draws
from pairsim.functions.numbers import div
from pairsim.guards import require_positive
from pairsim.models.adamw import AdamW
from pairsim.models.epochs import (
    STEPS_SCHEMA,
    EpochTrainer,
    iter_mini_batches,
    compute_loss_and_gradient,
)
from pairsim.operators.ordering import BlockOrder, hash_order
from pairsim.sources.scratch import split_into_parts, shared

SHARD_OUTPUT_SCHEMA = "is_loss BOOLEAN, index BIGINT, n BIGINT, values ARRAY<DOUBLE>"

# Step losses are flushed once this many are buffered, and at the end of an epoch.
LOGGED_STEPS = 2**15


def _build_shard_output(
    is_loss: bool, index: np.ndarray, n: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Build the rows to average across shards: either per-token optimizer state or per-step loss."""
    columns = {"is_loss": np.full(len(index), is_loss), "index": index, "n": n}
    return pa.record_batch(
        {**columns, "values": from_matrix(values.reshape(len(index), -1).astype(float))}
    )


def _train_shard(
    start: Broadcast, batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Memory is bounded: a shard holds at most `sync_steps` mini-batches, regardless of training set size.
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches)
    optimizer = AdamW(**copy.deepcopy(start.value))
    step_losses = []
    is_updated = np.zeros(len(optimizer.state), bool)
    for sequences, labels in iter_mini_batches(shard, batch_size):
        loss, (rows, gradients) = compute_loss_and_gradient(
            optimizer.embedding, sequences, labels
        )
        optimizer.step((rows, gradients / len(labels)))
        step_losses.append((len(labels), loss / len(labels)))
        is_updated[rows] = True
    yield _build_shard_output(
        True, np.arange(len(step_losses)), *map(np.array, zip(*step_losses))
    )
    yield _build_shard_output(
        False,
        np.flatnonzero(is_updated),
        np.full(is_updated.sum(), len(shard)),
        optimizer.state[is_updated],
    )


@dataclass(frozen=True)
class NetworkTrainer(EpochTrainer):
    """Trainer for many small, cheap steps. A step runs one mini-batch per shard and updates only the tokens in it.

    `shards` is the number of parallel tasks; increase it for a large training set. It affects the result like any
    other hyperparameter, but cluster size does not. One shard matches single-machine training for any `sync_steps`.
    """

    seed: int = SEED
    shards: int = 8
    sync_steps: int = 1024

    def __post_init__(self):
        super().__post_init__()
        require_positive(shards=self.shards, sync_steps=self.sync_steps)

    def _shuffled(self, spark: SparkSession, epoch: int) -> BlockOrder:
        return hash_order(
            spark,
            Draws(self.seed, ["pair_no", F.lit(epoch)]).number("order"),
            ["pair_no"],
        )

    def _run_epoch(
        self,
        optimizer: AdamW,
        examples: DataFrame,
        n_examples: int,
        epoch: int,
        log_path: str,
    ) -> None:
        n_steps = math.ceil(n_examples / (self.batch_size * self.shards))
        batch_id = div("row_idx", self.batch_size)
        partition_columns = {
            "part": div(batch_id, self.shards * self.sync_steps),
            "shard": (batch_id % self.shards).cast("int"),
        }
        spark = examples.sparkSession
        first_steps = range(0, n_steps, self.sync_steps)
        losses = []
        parts = split_into_parts(
            examples.withColumns(partition_columns),
            len(first_steps),
            "shard",
            self.shards,
        )
        for first_step, part in zip(first_steps, parts):
            with shared(spark, vars(optimizer)) as start:
                # The collected result has at most one row per token plus `sync_steps` loss rows.
                averages = self._averages(start, part).toArrow()
            _, tokens, _, states = averages.filter(
                pc.invert(averages["is_loss"])
            ).columns
            optimizer.state[tokens.to_numpy()] = to_matrix(states).reshape(
                -1, *optimizer.state.shape[1:]
            )
            optimizer.steps += min(self.sync_steps, n_steps - first_step)
            _, steps, sizes, values = averages.filter(averages["is_loss"]).columns
            step_losses = zip(
                steps.to_pylist(),
                sizes.to_pylist(),
                pc.list_element(values, 0).to_pylist(),
            )
            losses += [
                (epoch, first_step + step, size, loss)
                for step, size, loss in step_losses
            ]
            if len(losses) >= LOGGED_STEPS or first_step == first_steps[-1]:
                create_local_dataframe(spark, losses, STEPS_SCHEMA).coalesce(
                    1
                ).write.parquet(f"{log_path}/{first_step}")
                losses = []

    def _averages(self, start: Broadcast, part: DataFrame) -> DataFrame:
        """Train a copy of the optimizer on each shard and average the results.

        Each token is averaged only over the shards that updated it, to avoid diluting updates to rare tokens.
        """
        sharded = part.repartitionById(self.shards, "shard").sortWithinPartitions(
            "row_idx"
        )
        train = partial(_train_shard, start, self.batch_size)
        shard_outputs = sharded.select("sequences", "label").mapInArrow(
            train, SHARD_OUTPUT_SCHEMA
        )
        mean_exprs = (
            f"sum(n * get(values, {i})) / sum(n)"
            for i in range(3 * self.network.embedding.shape[1])
        )
        values = F.expr(f"array({', '.join(mean_exprs)})").alias("values")
        return shard_outputs.groupBy("is_loss", "index").agg(
            F.sum("n").alias("n"), values
        )
