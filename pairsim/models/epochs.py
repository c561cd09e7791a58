"""Shared training loop for token vector models, with one optimizer per run and a resumable checkpoint per epoch."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.defaults import BATCH_SIZE, TEXT_COLUMNS
from pairsim.guards import require_positive
from pairsim.models.adamw import AdamW, restore_moments, save_moments
from pairsim.models.base import NothingToLearn, Round
from pairsim.models.store import read_scorer, write_scorer
from pairsim.models.token_vectors import (
    Gradient,
    Sequences,
    TokenVectorModel,
    forward,
    split_into_batches,
    unpack_sequences,
)
from pairsim.operators.ordering import BlockOrder, with_row_index
from pairsim.sources.commits import CommitLog, record_or_validate_settings
from pairsim.sources.inputs import record_input_manifest
from pairsim.sources.scratch import cached, create_scratch_folder, temporary_scratch

STEPS_SCHEMA = "epoch INT, step BIGINT, n BIGINT, train_loss DOUBLE"


def iter_mini_batches(
    examples: pa.Table | pa.RecordBatch, batch_size: int
) -> Iterator[tuple[Sequences, np.ndarray]]:
    """Iterate over (sequences, labels) in mini-batches of `batch_size` examples."""
    labels = np.split(
        examples["label"].to_numpy(), range(batch_size, len(examples), batch_size)
    )
    return zip(
        split_into_batches(*unpack_sequences(examples["sequences"]), batch_size), labels
    )


def compute_loss_and_gradient(
    embedding: np.ndarray, sequences: Sequences, labels: np.ndarray
) -> tuple[float, Gradient]:
    """Return the summed absolute error of a mini-batch and its gradient. Missing predictions are treated as 0."""
    predictions, backward = forward(embedding, *sequences)
    errors = np.nan_to_num(predictions) - labels
    return np.abs(errors).sum(), backward(np.sign(errors))


@dataclass(frozen=True)
class EpochTrainer(ABC):
    """Fine-tunes `network` with absolute error loss. Pairs need a unique `pair_no`, which gives their file order.

    The optimizer's moments and step count persist across epochs. If `path` is set, they are checkpointed there after
    every epoch, with the model and its step losses. A rerun resumes from the last checkpoint and produces the same
    weights as an uninterrupted run. Resuming with different settings or training pairs raises an error.
    """

    network: TokenVectorModel
    epochs: int = 1
    batch_size: int = BATCH_SIZE
    learning_rate: float = 0.003
    shuffle: bool = True
    weight_decay: float = 0.01
    path: str | None = None

    def __post_init__(self):
        require_positive(
            epochs=self.epochs,
            batch_size=self.batch_size,
            learning_rate=self.learning_rate,
        )

    def settings(self) -> dict:
        """Return the settings that, together with the data, determine the result of an epoch."""
        network_hash = hashlib.sha256(
            repr(self.network.vocabulary).encode() + self.network.embedding.tobytes()
        ).hexdigest()
        params = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name not in ("epochs", "path")
        }
        return {
            **params,
            "trainer": type(self).__name__,
            "network": network_hash,
            "max_length": self.network.max_length,
        }

    def fit(self, train: DataFrame) -> list[Round]:
        spark = train.sparkSession
        train = train.select("pair_no", *TEXT_COLUMNS, "label")
        commit_log = CommitLog(
            spark, self.path or create_scratch_folder(spark, "epochs")
        )
        if self.path:
            record_or_validate_settings(commit_log, self.settings())
            record_input_manifest(commit_log, {"training pairs": train})
        if len(commit_log.finished()) < self.epochs:
            with cached(
                train.select(
                    "pair_no", "label", self.network.sequences().alias("sequences")
                )
            ) as examples:
                self._run_remaining_epochs(examples, commit_log)
        loss = F.expr("sum(n * train_loss) / sum(n)")
        losses = dict(read_step_losses(commit_log).groupBy("epoch").agg(loss).collect())
        folders = commit_log.finished()
        return [
            Round(read_scorer(spark, folders[epoch]), losses[epoch])
            for epoch in range(self.epochs)
        ]

    def _run_remaining_epochs(self, examples: DataFrame, commit_log: CommitLog) -> None:
        spark = examples.sparkSession
        folders = list(commit_log.finished().values())
        if not (n := examples.count()):
            raise NothingToLearn
        optimizer = self._optimizer(
            (read_scorer(spark, folders[-1]) if folders else self.network).embedding
        )
        if folders:
            restore_moments(spark, optimizer, f"{folders[-1]}/optimizer")
        for epoch in range(len(folders), self.epochs):
            with temporary_scratch(), commit_log.attempt(epoch) as folder:
                indexed = with_row_index(
                    examples,
                    self._shuffled(spark, epoch) if self.shuffle else "pair_no",
                )
                self._run_epoch(
                    optimizer, indexed.drop("pair_no"), n, epoch, f"{folder}/steps"
                )
                write_scorer(
                    spark, self.network.with_embedding(optimizer.embedding), folder
                )
                save_moments(spark, optimizer, f"{folder}/optimizer")

    def _optimizer(self, embedding: np.ndarray) -> AdamW:
        return AdamW.starting_at(embedding, self.learning_rate, self.weight_decay)

    @abstractmethod
    def _shuffled(self, spark: SparkSession, epoch: int) -> BlockOrder:
        """Return the random ordering of the examples for this epoch."""

    @abstractmethod
    def _run_epoch(
        self, optimizer: AdamW, examples: DataFrame, n: int, epoch: int, log_path: str
    ) -> None:
        """Run `optimizer` over the `n` examples in `row_idx` order, and write the step losses under `log_path`."""


def read_step_losses(commit_log: CommitLog) -> DataFrame:
    """Read the loss and example count of every step in the committed epochs."""
    folders = [f"{folder}/steps" for folder in commit_log.finished().values()]
    return commit_log.spark.read.schema(STEPS_SCHEMA).parquet(
        *folders, recursiveFileLookup=True
    )
