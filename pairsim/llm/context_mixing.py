"""A byte-level language model using logistic context mixing (Mahoney, 2005) to score texts in bits per byte.

Five predictors each estimate the odds of the next bit from what followed the same hashed context in the training
texts. The contexts are the last one to four bytes, and the current word prefix. Spark aggregates their counts over
the whole corpus. A mixer sums the log odds with weights selected by a gate, and an adaptive probability map (APM)
refines the result. Both learn online from the text being scored: each block of bytes is predicted before the update.

Every text starts from the same state, and all sums are of integers, so its score is a true probability and does not
depend on other texts or on partitioning. A-Z is lower-cased, and the end of a text is predicted as one extra byte.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.llm.byte_words import to_lowercase_bytes
from pairsim.llm.texts import (
    limit_arrow_batch_bytes,
    lengths_to_offsets,
    rebatch_by_text_size,
    text_udf,
    sanitize_text,
)

# End-of-text marker. This byte never occurs in valid UTF-8.
END = 0xFF

ORDERS = np.array([1, 2, 3, 4], np.uint32)
HISTORY = 8
PREDICTORS = len(ORDERS) + 1
GOLDEN_RATIO = 0x9E3779B97F4A7C15

# The longer contexts each hash to 2^bits buckets of 64 bytes. The model is 44 MB at 18 bits and 709 MB at 22.
TABLE_BITS, MAX_TABLE_BITS = 18, 22
FEWER_BITS = np.array([3, 3, 1, 0, 0], np.uint32)
PAGE_CELLS = 2**16

# `TABLE_BITS` suffices for this many tokens. Short contexts mostly repeat, so the table doubles per 32x more tokens.
TABLE_TOKENS, GROWTH_PER_BIT = 2**27, 32

# Additive smoothing for the count of each bit value. Log odds are quantized to steps of 1/12 and stored as int8.
SMOOTHING = 0.2
STEPS_PER_NAT = 12

# Weights are quantized to steps of 1/256 and errors to steps of 1/1024, which keeps float32 arithmetic exact.
WEIGHT_STEPS = 256
ERROR_STEPS = 1024
MAX_WEIGHT = 4
LEARNING_RATE, DAMPING = 0.06, 100.0
WORD_PLACES = 4
GATES = 2 * WORD_PLACES

# The APM has one level per two steps of log odds. The mixer's output is its prior, worth `MAP_PRIOR` observed bits.
MAX_LEVEL = 72
STEPS_PER_LEVEL = 2
MAP_PRIOR = 200.0
LEVELS = 2 * MAX_LEVEL + 1
CHANCES = 1 / (
    1
    + np.exp(np.arange(MAX_LEVEL, -MAX_LEVEL - 1, -1) * STEPS_PER_LEVEL / STEPS_PER_NAT)
)
ERRORS = np.rint((1 - CHANCES) * ERROR_STEPS).astype(np.float32)

BLOCK_BYTES = 256
LANES = 24
COUNTED_BYTES = 2**13

PAGE_SCHEMA = "page INT, cells BINARY, counts BINARY"


class _ByteStream:
    """A batch of texts as one byte array, with the context state at each position."""

    def __init__(self, texts: pa.StringArray):
        self.data, self.offsets = to_lowercase_bytes(texts, END)
        padded = np.append(np.full(HISTORY, END, np.uint8), self.data)
        # The bytes before each position packed into a uint64, with the latest in the most significant byte.
        self.history = np.ndarray(len(self.data), "<u8", padded, strides=1).copy()
        # Number of history bytes in the current word, including the byte before it.
        self.in_word = np.ones(len(self.data), np.uint8)
        is_word_byte = (padded != END) & (padded > ord(" "))
        in_same_word = np.ones(len(self.data), bool)
        for lag in range(1, HISTORY):
            in_same_word &= is_word_byte[HISTORY - lag : -lag]
            self.in_word += in_same_word.view(np.uint8)
            # Near the start of a text, mask out all history before the previous text's end marker.
            near_start = self.offsets[:-1][np.diff(self.offsets) >= lag] + lag - 1
            self.history[near_start] &= np.uint64(2**64 - 2 ** (64 - 8 * lag))


@dataclass(frozen=True)
class Layout:
    """Maps contexts to hash table positions. A bucket has one cell per nibble value.

    A context's bucket covers the next byte's high nibble, and the following 16 buckets cover the low nibble.
    """

    table_bits: int

    @cached_property
    def bits(self) -> np.ndarray:
        return self.table_bits - FEWER_BITS

    @cached_property
    def starts(self) -> np.ndarray:
        """The first bucket of each predictor, followed by the total number of buckets."""
        return lengths_to_offsets(2**self.bits + 16).astype(np.uint32)

    @property
    def n_pages(self) -> int:
        return math.ceil(16 * self.starts[-1] / PAGE_CELLS)

    def cells(self, stream: _ByteStream, at: np.ndarray | slice) -> np.ndarray:
        """Return the cell indices for the positions `at`, with shape [predictor, nibble, position]."""
        history = stream.history[at]
        byte = stream.data[at].astype(np.uint32)
        buckets = np.empty((PREDICTORS, len(byte)), np.uint32)
        np.right_shift(
            (history >> 32).astype(np.uint32),
            32 - 8 * ORDERS[:, None],
            out=buckets[:-1],
        )
        buckets[-1] = (history >> (64 - 8 * stream.in_word[at])) * np.uint64(
            GOLDEN_RATIO
        ) >> 32
        buckets *= np.uint32(GOLDEN_RATIO >> 32)
        buckets >>= 32 - self.bits[:, None]
        buckets += self.starts[:-1, None]
        buckets <<= 4
        return (buckets[:, None] + np.stack([byte >> 4, byte + 16])).astype(np.intp)


def _bit_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the log odds of each cell's four bits, each conditioned on the preceding bits."""
    odds = np.empty((len(counts), 4), np.int8)
    for depth in range(4):
        width = 8 >> depth
        log_counts = np.log(counts.reshape(-1, 2, width).sum(axis=2) + SMOOTHING)
        quantized = np.rint((log_counts - log_counts[:, ::-1]) * STEPS_PER_NAT).clip(
            -127, 127
        )
        odds[:, depth] = np.repeat(quantized.ravel(), width)
    return odds


class ContextModel:
    """A fitted context-mixing model. `odds` packs four int8 log odds per cell, so one lookup covers a nibble."""

    def __init__(self, layout: Layout, odds: np.ndarray):
        self.layout, self.odds = layout, odds

    def __call__(self, texts: pa.StringArray) -> pa.Array:
        """Return the code length of each text in bits. Texts of similar length are batched together."""
        stream = _ByteStream(texts)
        bits = np.zeros(len(texts))
        longest_first = np.argsort(-np.diff(stream.offsets))
        for start in range(0, len(texts), LANES):
            batch_indices = longest_first[start : start + LANES]
            bits[batch_indices] = self._read(
                stream, stream.offsets[batch_indices], stream.offsets[batch_indices + 1]
            )
        return pa.array(bits)

    def _predictions(
        self, stream: _ByteStream, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds [predictor, bit, position] of the observed bits, and each position's gate.

        The gate encodes the position within the word, and whether the word predictor has nonzero log odds for the
        byte's first bit. They are zero for an unseen word.
        """
        packed = self.odds.take(self.layout.cells(stream, at))
        odds = (
            packed.view(np.int8)
            .reshape(PREDICTORS, 2, -1, 4)
            .swapaxes(2, 3)
            .astype(np.float32, order="C")
        )
        gates = 2 * (np.minimum(stream.in_word[at], WORD_PLACES) - 1) + (
            odds[-1, 0, 0] != 0
        )
        return odds.reshape(PREDICTORS, 8, -1), gates

    def _read(
        self, stream: _ByteStream, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the code lengths of a batch of texts sorted longest first. Each has its own mixer weights and APM."""
        weights = np.full((PREDICTORS, len(starts) * GATES), 1 / PREDICTORS)
        grad_sq_sum = np.full(weights.shape, DAMPING)
        apm_counts = np.zeros((len(starts), LEVELS))
        bits = np.zeros(len(starts))
        for offset in range(0, ends[0] - starts[0], BLOCK_BYTES):
            sizes = (ends - starts - offset).clip(0, BLOCK_BYTES)
            lane = np.repeat(np.arange(len(starts)), sizes)
            at = (
                np.arange(len(lane))
                + (starts + offset - lengths_to_offsets(sizes)[:-1])[lane]
            )
            odds, gates = self._predictions(stream, at)
            weight_indices = lane * GATES + gates
            quantized_weights = (
                np.rint(weights * WEIGHT_STEPS) / (WEIGHT_STEPS * STEPS_PER_LEVEL)
            ).astype(np.float32)
            mixed = np.einsum(
                "pbn,pn->bn", odds, quantized_weights.take(weight_indices, axis=1)
            )
            levels = (np.rint(mixed).clip(-MAX_LEVEL, MAX_LEVEL) + MAX_LEVEL).astype(
                np.intp
            )

            # A bit at the opposite level was mispredicted with the same confidence.
            apm_probs = (apm_counts + MAP_PRIOR * CHANCES) / (
                apm_counts + apm_counts[:, ::-1] + MAP_PRIOR
            )
            block_counts = np.bincount(
                (levels + lane * LEVELS).ravel(), minlength=apm_counts.size
            ).reshape(apm_counts.shape)
            bits -= (block_counts * np.log2(apm_probs)).sum(axis=1)
            apm_counts += block_counts

            byte_grads = np.einsum("pbn,bn->pn", odds, ERRORS.take(levels))
            grads = np.array(
                [
                    np.bincount(weight_indices, grad, weights.shape[1])
                    for grad in byte_grads
                ]
            )
            grads /= STEPS_PER_NAT * ERROR_STEPS
            grad_sq_sum += grads**2
            weights = (weights + LEARNING_RATE * grads / np.sqrt(grad_sq_sum)).clip(
                -MAX_WEIGHT, MAX_WEIGHT
            )
        return bits


def _serialize_nonzero_cells(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for page_id, page in enumerate(counts.reshape(-1, PAGE_CELLS)):
        if len(nonzero := np.flatnonzero(page > 0)):
            payload = {
                "cells": [nonzero.astype(np.uint16).tobytes()],
                "counts": [page[nonzero].tobytes()],
            }
            yield pa.record_batch({"page": pa.array([page_id], pa.int32()), **payload})


def _count_contexts(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(layout.n_pages * PAGE_CELLS, np.uint32)
    n_bytes = 0
    for batch in rebatch_by_text_size(batches):
        stream = _ByteStream(batch["text"])
        # Flush the counts before they can overflow. Each byte adds at most 1 to any cell.
        if n_bytes + len(stream.data) >= 2**32:
            yield from _serialize_nonzero_cells(counts)
            counts[:], n_bytes = 0, 0
        n_bytes += len(stream.data)
        for start in range(0, len(stream.data), COUNTED_BYTES):
            np.add.at(
                counts,
                layout.cells(stream, slice(start, start + COUNTED_BYTES)).ravel(),
                np.uint32(1),
            )
    yield from _serialize_nonzero_cells(counts)


def _merge_page_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = defaultdict(lambda: np.zeros(PAGE_CELLS, np.int64))
    for batch in batches:
        for page_id, cells, counts in zip(*batch.to_pydict().values()):
            pages[page_id][np.frombuffer(cells, np.uint16)] += np.frombuffer(
                counts, np.uint32
            )
    for page_id, counts in pages.items():
        yield pa.record_batch(
            {
                "page": pa.array([page_id], pa.int32()),
                "odds": [_bit_log_odds(counts).tobytes()],
            }
        )


def choose_table_bits(n_tokens: int) -> int:
    """Return the table bits for `n_tokens` tokens. Every worker must hold the table; the largest covers 2^47 tokens."""
    candidates = (
        bits
        for bits in count(TABLE_BITS)
        if n_tokens <= TABLE_TOKENS * GROWTH_PER_BIT ** (bits - TABLE_BITS)
    )
    return min(next(candidates), MAX_TABLE_BITS)


def fit_context_model(docs: DataFrame, table_bits: int = TABLE_BITS) -> ContextModel:
    """Fit a model by counting the contexts of every byte in `text`. The model's size depends only on `table_bits`.

    Duplicate rows are each counted, and null text is treated as empty. With no rows, all bits are equally likely.
    """
    if not FEWER_BITS.max() < table_bits <= MAX_TABLE_BITS:
        raise ValueError(
            f"table_bits must be from {FEWER_BITS.max() + 1} to {MAX_TABLE_BITS}, not {table_bits}"
        )
    limit_arrow_batch_bytes(docs.sparkSession)
    layout = Layout(table_bits)
    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        partial(_count_contexts, layout), PAGE_SCHEMA
    )
    pages = (
        counts.repartition("page")
        .mapInArrow(_merge_page_counts, "page INT, odds BINARY")
        .toArrow()
    )
    odds = np.zeros((layout.n_pages, PAGE_CELLS), np.uint32)
    for page_id, page in zip(*pages.columns):
        odds[page_id.as_py()] = np.frombuffer(page.as_buffer(), np.uint32)
    return ContextModel(layout, odds.ravel())


def bits_per_byte(bits: Column, n_bytes: Column) -> Column:
    """Compute bits per predicted byte. The end-of-text marker counts as a byte, so this is defined for empty text."""
    return bits / (n_bytes + 1)


def with_code_length(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add `bits` (the text's negative log2 probability) and `bits_per_byte`.

    In addition to the model, a task needs about 15 bytes of memory per byte of its longest text.
    """
    scored = docs.withColumn("bits", text_udf(model, "DOUBLE")("text"))
    return scored.withColumn(
        "bits_per_byte", bits_per_byte(F.col("bits"), F.octet_length(sanitize_text()))
    )
