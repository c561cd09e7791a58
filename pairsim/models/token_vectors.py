"""The token-vector model: mean-pool each sentence's token embeddings and score pairs by cosine similarity."""

import copy
import io
from collections.abc import Callable, Iterator, Mapping
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.arrays import from_matrix, to_matrix, flatten_with_lengths
from pairsim.defaults import MAX_LENGTH, MAX_SCORE, TEXT_COLUMNS
from pairsim.functions.sequences import NUM_SPECIAL_TOKENS, max_content_length
from pairsim.guards import TableTooLargeError, collect_bounded
from pairsim.models.base import ColumnScorer
from pairsim.operators.pairs import is_complete
from pairsim.operators.tokenizers import MAX_VOCABULARY, WordPieces
from pairsim.sources import files

# Every task holds a copy of the embedding matrix, so cap it at 1 GB of 32-bit floats.
MAX_WEIGHTS = 2**28
SCORING_BATCH = 1024

# A sparse gradient: the embedding row indices used by a batch, and the gradient of each row.
Gradient = tuple[np.ndarray, np.ndarray]

# The concatenated embedding row indices of sequence pairs, and the length of each sequence.
Sequences = tuple[np.ndarray, np.ndarray]


def _pack_sequences(tokens: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each pair as one binary value of int32s: the first sequence's length, then both sequences."""
    boundaries = np.append(0, lengths.cumsum()[1::2])
    values = np.insert(tokens, boundaries[:-1], lengths[::2]).astype("<i4")
    offsets = pa.py_buffer(
        (4 * (boundaries + np.arange(len(boundaries)))).astype(np.int32)
    )
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, offsets, pa.py_buffer(values)]
    )


def unpack_sequences(packed: pa.Array | pa.ChunkedArray) -> Sequences:
    """Deserialize the binary values produced by `TokenVectorModel.sequences`."""
    sizes = pc.binary_length(packed).to_numpy() // 4
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), "<i4")
    starts = sizes.cumsum() - sizes
    return (
        np.delete(values, starts),
        np.column_stack([values[starts], sizes - 1 - values[starts]]).ravel(),
    )


def split_into_batches(
    tokens: np.ndarray, lengths: np.ndarray, n_pairs: int
) -> Iterator[Sequences]:
    split_indices = np.arange(2 * n_pairs, len(lengths), 2 * n_pairs)
    return zip(
        np.split(tokens, lengths.cumsum()[split_indices - 1]),
        np.split(lengths, split_indices),
    )


def forward(
    embedding: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Gradient]]:
    """Return predictions for concatenated sequence pairs, and a function that backpropagates the loss gradient."""
    means = (
        np.add.reduceat(
            embedding[tokens].astype(np.float64), lengths.cumsum() - lengths
        )
        / lengths[:, None]
    )
    pair_vectors = means.reshape(-1, 2, means.shape[1])
    norms = np.linalg.norm(pair_vectors, axis=2, keepdims=True)
    is_defined = (norms > 0).all(axis=(1, 2))
    norms[~is_defined] = np.inf
    unit_vectors = pair_vectors / norms
    cosines = (unit_vectors[:, 0] * unit_vectors[:, 1]).sum(axis=1)

    def backward(grad_output: np.ndarray) -> Gradient:
        cosine_grads = (
            unit_vectors[:, ::-1] - cosines[:, None, None] * unit_vectors
        ) / norms
        sequence_grads = (
            MAX_SCORE * grad_output[:, None, None] * cosine_grads
        ).reshape(means.shape) / lengths[:, None]
        unique_tokens, inverse_indices = np.unique(tokens, return_inverse=True)
        flat_indices = inverse_indices[:, None] * means.shape[1] + np.arange(
            means.shape[1]
        )
        token_grads = np.bincount(
            flat_indices.ravel(), np.repeat(sequence_grads, lengths, axis=0).ravel()
        )
        return unique_tokens, token_grads.reshape(len(unique_tokens), -1)

    return np.where(is_defined, MAX_SCORE * cosines, np.nan), backward


class TokenVectorModel(ColumnScorer):
    """Predicts `MAX_SCORE` times the cosine similarity, or null if either mean embedding is the zero vector.

    Row i of `embedding` corresponds to the vocabulary's i-th token.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: Mapping[str, int],
        embedding: np.ndarray,
        max_length: int = MAX_LENGTH,
    ):
        if embedding.size > MAX_WEIGHTS:
            raise TableTooLargeError(f"the model has more than {MAX_WEIGHTS:,} weights")
        self.spark = spark
        self.vocabulary = dict(vocabulary)
        self.embedding = embedding
        self.max_length = max_length
        self.tokenizer = WordPieces(
            spark, {token: row for row, token in enumerate(vocabulary)}
        )

    @classmethod
    def from_table(cls, wordpieces: DataFrame, max_length: int = MAX_LENGTH) -> Self:
        rows = collect_bounded(wordpieces, MAX_VOCABULARY, "the vocabulary").sort_by(
            "token"
        )
        vocabulary = dict(zip(rows["token"].to_pylist(), rows["token_id"].to_pylist()))
        return cls(
            wordpieces.sparkSession,
            vocabulary,
            to_matrix(rows["embedding"]),
            max_length,
        )

    def with_embedding(self, embedding: np.ndarray) -> Self:
        model = copy.copy(self)
        model.embedding = embedding
        return model

    def _sequencer(self) -> Callable[[pa.Array, pa.Array], Sequences]:
        """Return a function that tokenizes pairs, truncates them and adds special tokens within a task.

        As separate column expressions, each sentence and step would need its own Python worker.
        """
        encode = self.tokenizer.batch_encoder()
        special_tokens = self.tokenizer.special
        max_tokens = max_content_length(self.max_length)

        def build_sequences(first: pa.Array, second: pa.Array) -> Sequences:
            interleaved_indices = np.arange(2 * len(first)).reshape(2, -1).T.ravel()
            tokens, lengths = flatten_with_lengths(
                encode(pa.concat_arrays([first, second]).take(interleaved_indices))
            )
            positions = np.arange(len(tokens)) - np.repeat(
                lengths.cumsum() - lengths, lengths
            )
            tokens = tokens[positions < max_tokens]
            lengths = np.minimum(lengths, max_tokens)
            boundaries = np.column_stack(
                [lengths.cumsum() - lengths, lengths.cumsum()]
            ).ravel()
            return (
                np.insert(
                    tokens,
                    boundaries,
                    np.tile([special_tokens.cls, special_tokens.sep], len(lengths)),
                ),
                lengths + NUM_SPECIAL_TOKENS,
            )

        return build_sequences

    def sequences(self) -> Column:
        """Return a binary column of both sentences' embedding row indices. Decode it with `unpack_sequences`."""
        build_sequences = self._sequencer()

        @F.arrow_udf("binary")
        def encode_and_pack(first: pa.Array, second: pa.Array) -> pa.Array:
            return _pack_sequences(*build_sequences(first, second))

        return encode_and_pack(self.inputs()["_first"], self.inputs()["_second"])

    def inputs(self) -> dict[str, Column]:
        first, second = (F.coalesce(name, F.lit("")) for name in TEXT_COLUMNS)
        return {"_first": first, "_second": second, "_complete": is_complete()}

    def prediction(self) -> Column:
        embedding = self.spark.sparkContext.broadcast(self.embedding)
        build_sequences = self._sequencer()

        # Avoid an iterator UDF so that multiple versions of a model can share one Python worker.
        @F.arrow_udf("double")
        def predict(first: pa.Array, second: pa.Array) -> pa.Array:
            batches = split_into_batches(*build_sequences(first, second), SCORING_BATCH)
            return pa.array(
                np.concatenate(
                    [forward(embedding.value, *batch)[0] for batch in batches]
                ),
                from_pandas=True,
            )

        return F.when(F.col("_complete"), predict("_first", "_second"))

    def token_vectors(self) -> DataFrame:
        """Return token_id, token and embedding, in the schema that `from_table` reads."""
        table = {
            "token_id": list(self.vocabulary.values()),
            "token": list(self.vocabulary),
            "embedding": from_matrix(self.embedding),
        }
        return self.spark.createDataFrame(pa.table(table))

    def save(self, spark: SparkSession, folder: str) -> dict:
        buffer = io.BytesIO()
        np.savez(buffer, embedding=self.embedding)
        files.write_bytes(spark, f"{folder}/weights.npz", buffer.getvalue())
        return {"vocabulary": self.vocabulary, "max_length": self.max_length}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: dict) -> Self:
        weights = np.load(io.BytesIO(files.read_bytes(spark, f"{folder}/weights.npz")))
        return cls(spark, embedding=weights["embedding"], **settings)
