"""Shingling, MinHash signatures, Bayesian pruning of candidate pairs and exact Jaccard similarity."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from pairsim.defaults import SEED

MAX_HASHES = 256
HASHES_PER_ROUND = 32
SHINGLES_PER_BATCH = 512
COLUMNS_PER_BATCH = 2048
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    `tolerance` bounds the probability that a pair exactly at the threshold shares no band, and is also the posterior
    probability below which a candidate is pruned. The false negative rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.tolerance < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    def _bands_needed(self, band_size: int) -> int:
        mismatch_prob = max(1 - self.threshold**band_size, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(mismatch_prob))

    @cached_property
    def band_size(self) -> int:
        """The largest, and therefore most selective, band size whose bands fit in the signature."""
        return max(
            (
                size
                for size in range(1, 33)
                if size * self._bands_needed(size) <= MAX_HASHES
            ),
            default=1,
        )

    @cached_property
    def n_bands(self) -> int:
        return self._bands_needed(self.band_size)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(SEED).integers(
                2**32, size=self.n_bands * self.band_size, dtype=np.uint32
            )
            | 1
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return the distinct 64-bit hashes of the word n-grams, after lowercasing and splitting on whitespace.

        A text with fewer than `shingle_words` words has one shingle, and a text with no words has none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        size = min(self.shingle_words, len(words))
        ngram_hashes = word_hashes[: len(words) - size + 1]
        for offset in range(1, size):
            ngram_hashes = (
                _mix_hashes(ngram_hashes)
                + word_hashes[offset : offset + len(ngram_hashes)]
            )
        ngram_hashes = np.sort(ngram_hashes)
        return np.concatenate(
            [ngram_hashes[:1], ngram_hashes[1:][ngram_hashes[1:] != ngram_hashes[:-1]]]
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature: 16 bits of the minimum under each permutation of the odd 32-bit integers."""
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), SHINGLES_PER_BATCH):
            permuted = (
                hashes32[start : start + SHINGLES_PER_BATCH, None] * self._multipliers
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        return (min_hashes >> 1).astype("<u2").tobytes()

    def sketch(self, texts: pa.StringArray, with_shingles: bool) -> pa.StructArray:
        """Return each text's shingle set `size`, `signature` and packed `shingles` (null unless `with_shingles`)."""
        sets = [self.shingles(text) for text in texts.to_pylist()]
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "signature": pa.array(map(self.signature, sets), pa.binary()),
            "shingles": pa.array(
                (shingles.tobytes() if with_shingles else None for shingles in sets),
                pa.binary(),
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each LSH band to a 64-bit key. The result has one row per band and one column per signature."""
        bands = signatures.reshape(
            len(signatures), self.n_bands, self.band_size
        ).astype(np.uint64)
        return (bands @ np.cumprod(np.full(self.band_size, HASH_MULTIPLIER))).T.copy()

    def posterior(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) given 0, 1, ... matches among `n_compared` hashes, with a uniform prior.

        The posterior is a Beta distribution, whose tail probability is computed as a binomial sum.
        """
        n, t = n_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(n, matches) * t**matches * (1 - t) ** (n - matches)
                for matches in range(n)
            )
        )

    @cached_property
    def _looks(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning round."""
        n_hashes, rounds = len(self._multipliers), []
        for start in range(0, n_hashes, HASHES_PER_ROUND):
            stop = min(start + HASHES_PER_ROUND, n_hashes)
            min_matches = sum(
                probability < self.tolerance for probability in self.posterior(stop)
            )
            rounds.append((slice(start, stop), min(min_matches, stop)))
        return rounds

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare candidate pairs' signatures in rounds, dropping a pair once its posterior is below `tolerance`."""
        matches = np.zeros(len(left), np.int64)
        for hash_slice, min_matches in self._looks:
            matches += np.count_nonzero(
                signatures[left, hash_slice] == signatures[right, hash_slice], axis=1
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return intersection sizes for pairs from a small list of sets, using the incidence matrix times its transpose."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = freqs[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    cols = (np.cumsum(freqs > 1) - 1)[shingle_ids[is_shared]]
    overlap = np.zeros(np.broadcast(left, right).shape, np.int64)
    n_columns = np.count_nonzero(freqs > 1)
    for start in range(0, n_columns, COLUMNS_PER_BATCH):
        in_batch = (cols >= start) & (cols < start + COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[rows[in_batch], cols[in_batch] - start] = 1
        overlap += (incidence @ incidence.T)[left, right].astype(np.int64)
    return overlap


def jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of pairs from a small list of sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    overlap = intersection_sizes(sets, left, right)
    return overlap / (sizes[left] + sizes[right] - overlap)
