"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length segments and a remainder, and no tokens are dropped.
Segments are hash-partitioned into shards, which also mixes the sources, and each shard is packed by one task.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.guards import require_positive
from pairsim.llm.byte_pairs import BytePairEncoder
from pairsim.llm.texts import lengths_to_offsets, text_udf

END_OF_TEXT = "<|endoftext|>"
SEQUENCE_LENGTH = 2048
SHARD_BYTES = 2**22

PACKED_SCHEMA = (
    "shard BIGINT, sequence_no BIGINT, n_tokens INT, doc_ids ARRAY<BIGINT>, piece_nos ARRAY<INT>, "
    "cu_seqlens ARRAY<INT>, input_ids BINARY, position_ids BINARY"
)


class FreeSpaceIndex:
    """Index of open bins by free space, backed by a segment tree for best-fit lookups in logarithmic time.

    Leaf `i` is set if any bin has exactly `i` free space. An internal node is set if any leaf below it is set.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.bins = defaultdict(list)

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.tree[node] = bool(self.bins[free_space])
        while node := node // 2:
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def put(self, bin_id: int, free_space: int) -> None:
        self.bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take(self, item_size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `item_size` and return its id and free space, or None if no bin fits."""
        node = self.leaves + item_size
        while not self.tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free_space = node - self.leaves
        bin_id = self.bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space


def pack_best_fit(lengths: Iterable[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the fullest bin it fits in or to a new bin. Return each item's bin id."""
    open_bins = FreeSpaceIndex(capacity)
    n_bins = 0
    assignments = []
    for length in lengths:
        bin_id, free_space = open_bins.take(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        open_bins.put(bin_id, free_space - length)
        assignments.append(bin_id)
    return assignments


@dataclass(frozen=True)
class Layout:
    """Storage format of a sequence: `length` little-endian unsigned integers, padded with `end_id`."""

    length: int
    end_id: int
    dtype: np.dtype

    @classmethod
    def of(
        cls,
        encoder: BytePairEncoder,
        length: int = SEQUENCE_LENGTH,
        end_token: str = END_OF_TEXT,
    ) -> "Layout":
        require_positive(length=length)
        dtype = np.dtype("<u2" if max(encoder.n_ids, length) <= 2**16 else "<u4")
        return cls(length, encoder.special_ids[end_token], dtype)

    def to_matrix(self, rows: Sequence[bytes]) -> np.ndarray:
        """Decode `input_ids` or `position_ids` values into a matrix with one row per sequence."""
        return np.frombuffer(b"".join(rows), self.dtype).reshape(-1, self.length)

    def from_matrix(self, matrix: np.ndarray) -> pa.BinaryArray:
        return pa.array([row.tobytes() for row in matrix], pa.binary())


def _cut(ids: pa.ListArray, layout: Layout) -> pa.ListArray:
    """Append the end token to each document and split it into segments of at most `layout.length` tokens."""
    values, segments = ids.values.to_numpy(), []
    for start, stop in pairwise(ids.offsets.to_pylist()):
        tokens = np.append(values[start:stop], layout.end_id).astype(layout.dtype)
        segments.append(
            [
                tokens[pos : pos + layout.length].tobytes()
                for pos in range(0, len(tokens), layout.length)
            ]
        )
    return pa.array(segments, pa.list_(pa.binary()))


def _pack(
    segments: pa.Table, layout: Layout, shard: int, first_sequence_no: int
) -> pa.RecordBatch:
    segments = segments.append_column(
        "length", pc.divide(pc.binary_length(segments["ids"]), layout.dtype.itemsize)
    )
    tie_breakers = [(name, "ascending") for name in ("doc_id", "piece_no", "ids")]
    sort_order = pc.sort_indices(segments, [("length", "descending"), *tie_breakers])
    bin_ids = np.array(
        pack_best_fit(segments["length"].take(sort_order).to_pylist(), layout.length)
    )
    segments = segments.take(sort_order.take(np.argsort(bin_ids, kind="stable")))

    lengths = segments["length"].to_numpy()
    token_offsets = lengths_to_offsets(lengths)
    bin_offsets = lengths_to_offsets(np.bincount(bin_ids))
    n_tokens = np.diff(token_offsets[bin_offsets])
    mask = np.arange(layout.length) < n_tokens[:, None]
    input_ids = np.full(mask.shape, layout.end_id, layout.dtype)
    position_ids = np.zeros(mask.shape, layout.dtype)
    input_ids[mask] = np.frombuffer(b"".join(segments["ids"].to_pylist()), layout.dtype)
    position_ids[mask] = np.concatenate(
        [np.arange(length, dtype=layout.dtype) for length in lengths]
    )
    cu_seqlens = [
        token_offsets[first : last + 1] - token_offsets[first]
        for first, last in pairwise(bin_offsets)
    ]
    return pa.record_batch(
        {
            "shard": np.full(len(n_tokens), shard),
            "sequence_no": first_sequence_no + np.arange(len(n_tokens)),
            "n_tokens": n_tokens.astype(np.int32),
            "doc_ids": pa.ListArray.from_arrays(
                bin_offsets, segments["doc_id"].combine_chunks()
            ),
            "piece_nos": pa.ListArray.from_arrays(
                bin_offsets, segments["piece_no"].combine_chunks()
            ),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "input_ids": layout.from_matrix(input_ids),
            "position_ids": layout.from_matrix(position_ids),
        }
    )


def _chunk_shard(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a shard as one table, or as several if skew from duplicate rows makes it exceed `max_bytes`."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_documents(
    docs: DataFrame,
    encoder: BytePairEncoder,
    layout: Layout,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`) and pack them into sequences, with about `shard_bytes` of text per shard.

    Each output row is one sequence. Its i-th segment is segment `piece_nos[i]` of document `doc_ids[i]` and spans
    `input_ids` from `cu_seqlens[i]` to `cu_seqlens[i + 1]`. `position_ids` restart at 0 in each segment and are 0 in
    the padding after the first `n_tokens`. Decode both binary columns with `layout.to_matrix`.

    Every document ends with the end token, and a null or empty text has only that token. Duplicate rows and null ids
    are preserved. Segments of equal length are ordered by id. Other columns are ignored. A worker needs about
    21 bytes of memory per character of its longest text.
    """
    require_positive(shard_bytes=shard_bytes)
    n_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for chunk in _chunk_shard(batches, 4 * shard_bytes):
            packed = _pack(chunk, layout, key[0].as_py(), n_sequences)
            n_sequences += packed.num_rows
            yield packed

    segments = text_udf(
        lambda texts: _cut(encoder.encode(texts), layout), "ARRAY<BINARY>"
    )("text")
    return (
        docs.select(
            F.col("doc_id").cast("long"),
            F.posexplode_outer(segments).alias("piece_no", "ids"),
        )
        .withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "piece_no", "ids"), F.lit(n_shards))
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, PACKED_SCHEMA)
    )


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to the new directory `path` and return a DataFrame that reads from it."""
    packed.write.parquet(path, compression="zstd")
    return packed.sparkSession.read.schema(PACKED_SCHEMA).parquet(path)
