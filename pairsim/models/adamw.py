"""The AdamW optimizer (Loshchilov and Hutter, 2019) for a token embedding table."""

import io
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from pairsim.models.token_vectors import Gradient
from pairsim.sources import files

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


@dataclass
class AdamW:
    """Sparse AdamW. `state[token]` holds the token's vector and its gradient's first and second moment estimates.

    `state` and `steps` are the complete optimizer state, so restoring both resumes training exactly.
    """

    state: np.ndarray
    learning_rate: float
    weight_decay: float
    steps: int = 0

    @classmethod
    def starting_at(
        cls, embedding: np.ndarray, learning_rate: float, weight_decay: float
    ) -> Self:
        zeros = np.zeros_like(embedding)
        return cls(
            np.stack([embedding, zeros, zeros], axis=1), learning_rate, weight_decay
        )

    @property
    def embedding(self) -> np.ndarray:
        return self.state[:, 0]

    def step(self, gradient: Gradient) -> None:
        """Apply the update and weight decay to the gradient's rows only. For a dense update, include every row."""
        rows, grads = gradient
        self.steps += 1
        vectors, first_moment, second_moment = np.ascontiguousarray(
            self.state.take(rows, axis=0).swapaxes(0, 1)
        )
        first_moment = MEAN_DECAY * first_moment + (1 - MEAN_DECAY) * grads
        second_moment = SQUARE_DECAY * second_moment + (1 - SQUARE_DECAY) * grads**2
        denominator = np.sqrt(second_moment / (1 - SQUARE_DECAY**self.steps)) + EPSILON
        update = (
            first_moment / (1 - MEAN_DECAY**self.steps) / denominator
            + self.weight_decay * vectors
        )
        new_vectors = vectors - self.learning_rate * update
        self.state[rows] = np.array(
            [new_vectors, first_moment, second_moment], self.state.dtype
        ).swapaxes(0, 1)


def save_moments(spark: SparkSession, optimizer: AdamW, folder: str) -> None:
    """Save the optimizer's moments and step count. The vectors are saved with the model."""
    state_dict = {
        "means": optimizer.state[:, 1],
        "squares": optimizer.state[:, 2],
        "steps": optimizer.steps,
    }
    for name, values in state_dict.items():
        buffer = io.BytesIO()
        np.save(buffer, values)
        files.write_bytes(spark, f"{folder}/{name}.npy", buffer.getvalue())


def restore_moments(spark: SparkSession, optimizer: AdamW, folder: str) -> None:
    def load_array(name: str) -> np.ndarray:
        return np.load(io.BytesIO(files.read_bytes(spark, f"{folder}/{name}.npy")))

    optimizer.state[:, 1], optimizer.state[:, 2] = load_array("means"), load_array(
        "squares"
    )
    optimizer.steps = int(load_array("steps"))
