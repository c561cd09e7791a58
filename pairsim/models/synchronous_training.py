"""Synchronous fine-tuning of token vectors, with one optimizer and gradients aggregated across the cluster.

A batch's gradient is a sum over its examples, so it does not depend on how they are partitioned. The weights
therefore match an uninterrupted single-machine run, up to rounding error in the 64-bit sums.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.arrays import from_matrix, create_local_dataframe, to_matrix
from pairsim.functions.numbers import div
from pairsim.models.adamw import AdamW
from pairsim.models.epochs import (
    STEPS_SCHEMA,
    EpochTrainer,
    iter_mini_batches,
    compute_loss_and_gradient,
)
from pairsim.models.token_vectors import SCORING_BATCH
from pairsim.operators.ordering import BlockOrder, digest_order
from pairsim.session import cores
from pairsim.sources.scratch import split_into_parts, shared

# Below this many examples, task startup overhead outweighs the computation.
EXAMPLES_PER_TASK = 16_384


def _init_gradient_buffer(embedding: np.ndarray) -> np.ndarray:
    """Return a zeroed buffer with one gradient row per token, plus a final row whose first entry holds the loss."""
    return np.zeros((len(embedding) + 1, embedding.shape[1]))


def _accumulate_gradients(
    embedding: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = _init_gradient_buffer(embedding.value)
    for batch in batches:
        for sequences, labels in iter_mini_batches(batch, SCORING_BATCH):
            loss, (rows, gradients) = compute_loss_and_gradient(
                embedding.value, sequences, labels
            )
            sums[rows] += gradients
            sums[-1, 0] += loss
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"row": nonzero_rows, "sums": from_matrix(sums[nonzero_rows])}
    )


def _aggregate_loss_and_gradient(
    embedding: np.ndarray, batch: DataFrame
) -> tuple[float, np.ndarray]:
    """Sum the loss and gradient over a batch of any size.

    Each task's output and the collected result have at most one row per token, plus one for the loss.
    """
    sums = _init_gradient_buffer(embedding)
    sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(sums.shape[1]))
    with shared(batch.sparkSession, embedding) as broadcast_embedding:
        partial_sums = batch.mapInArrow(
            partial(_accumulate_gradients, broadcast_embedding),
            "row BIGINT, sums ARRAY<DOUBLE>",
        )
        rows, values = (
            partial_sums.groupBy("row")
            .agg(F.expr(f"array({sum_exprs})"))
            .toArrow()
            .columns
        )
    if len(rows):
        sums[rows.to_numpy()] = to_matrix(values)
    return float(sums[-1, 0]), sums[:-1]


@dataclass(frozen=True)
class SynchronousTrainer(EpochTrainer):
    """Trainer for exact 64-bit AdamW steps. Updates are dense: tokens absent from a batch get a zero gradient.

    Each step is a Spark job, so this suits batches of thousands of pairs or more; use `NetworkTrainer` for small ones.
    A shuffled epoch is ordered by the MD5 hex digest of 'epoch:pair_no', so other tools can reproduce the order.
    """

    batch_size: int = 4096

    def _optimizer(self, embedding: np.ndarray) -> AdamW:
        return super()._optimizer(embedding.astype(np.float64))

    def _shuffled(self, spark: SparkSession, epoch: int) -> BlockOrder:
        return digest_order(
            spark, F.md5(F.concat_ws(":", F.lit(epoch), "pair_no")), ["pair_no"]
        )

    def _run_epoch(
        self,
        optimizer: AdamW,
        examples: DataFrame,
        n_examples: int,
        epoch: int,
        log_path: str,
    ) -> None:
        batched = examples.withColumn("part", div("row_idx", self.batch_size))
        losses = []
        n_files = min(
            math.ceil(self.batch_size / EXAMPLES_PER_TASK), cores(examples.sparkSession)
        )
        for step, batch in enumerate(
            split_into_parts(
                batched, math.ceil(n_examples / self.batch_size), "row_idx", n_files
            )
        ):
            size = min(self.batch_size, n_examples - step * self.batch_size)
            loss, gradient = _aggregate_loss_and_gradient(
                optimizer.embedding, batch.select("sequences", "label")
            )
            optimizer.step((np.arange(len(gradient)), gradient / size))
            losses.append((epoch, step, size, loss / size))
        create_local_dataframe(examples.sparkSession, losses, STEPS_SCHEMA).coalesce(
            1
        ).write.parquet(log_path)
