"""Streaming Viterbi search for the best segmentation of text into SentencePiece pieces.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks and cannot be summed, so
the search validates transitions instead: one piece may follow another only if applying BPE to their concatenation
reproduces the same two pieces. Exactly one path consists entirely of valid transitions, and it is the BPE encoding.

The search is vectorized across text segments, advancing each by one character per step. The few segments that are
much longer than the rest would leave the batch nearly empty, so they use a scalar search that finds the same path.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd

UNKNOWN_PENALTY = 10.0

# Transition validity is cached in a fixed-size 16 MB hash table. A prime size distributes the keys evenly.
TRANSITION_CACHE_SLOTS = 4_194_301

# One vectorized step costs about MIN_COMPANY scalar steps. Short segments are not worth removing from the batch.
MIN_COMPANY, SHORT_STRETCH = 12, 256
MAX_SCALAR_CACHE_ENTRIES = 2**17

# Sentinel IDs in `PieceLattice.pieces`: no piece, and a character that does not appear in any piece.
NO_PIECE, FOREIGN = range(2)


@dataclass
class _Window:
    """Sliding window of Viterbi state, with a column per active segment (longest first) and a row per boundary.

    Each cell holds the score and last piece of the best path to its boundary. Rows start at boundary `first`, and
    `committed` holds the boundary up to which each segment's path is final.
    """

    starts: np.ndarray
    sizes: np.ndarray
    committed: np.ndarray
    scores: np.ndarray
    pieces: np.ndarray
    first: int = 0

    @classmethod
    def before(cls, offsets: np.ndarray, max_size: float) -> "_Window":
        sizes = np.diff(offsets)
        sizes[sizes > max_size] = 0
        order, shape = np.argsort(-sizes), (1, len(sizes))
        return cls(
            offsets[order],
            sizes[order],
            np.zeros_like(sizes),
            np.zeros(shape),
            np.full(shape, NO_PIECE, np.int32),
        )

    @property
    def last(self) -> int:
        return self.first + len(self.pieces) - 1

    def grow(self, n_rows: int) -> None:
        self.scores, self.pieces = (
            np.pad(cells, ((0, n_rows), (0, 0))) for cells in (self.scores, self.pieces)
        )

    def after(self, committed: np.ndarray) -> "_Window":
        """Return a window over the first `len(committed)` segments, dropping the rows committed in all of them."""
        first = int(committed.min(initial=self.last))
        active = slice(len(committed))
        cells = slice(first - self.first, None), active
        return _Window(
            self.starts[active],
            self.sizes[active],
            committed,
            self.scores[cells],
            self.pieces[cells],
            first,
        )


class PieceLattice:
    """Tokenizes normalized text into pieces from `scores` or single unknown characters. IDs index into `pieces`."""

    def __init__(self, scores: dict[str, float], merges: bool):
        self.scores, self.merges = scores, merges
        self.longest = max(map(len, scores))
        self.pieces = ["", "", *scores, *sorted(set("".join(scores)) - scores.keys())]
        self.lengths = np.array([max(len(piece), 1) for piece in self.pieces])
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.gains = np.array(
            [
                0.0 if merges else scores.get(piece, unknown_score)
                for piece in self.pieces
            ]
        )
        self.gains[NO_PIECE] = -math.inf
        self.verdicts = np.full(TRANSITION_CACHE_SLOTS if merges else 0, -1, np.int32)

        # Column n lists the pieces that are suffixes of piece n, longest first.
        piece_ids = {
            piece: piece_id for piece_id, piece in enumerate(self.pieces) if piece
        }
        self.endings = np.full((self.longest, len(self.pieces)), NO_PIECE, np.int32)
        self.endings[-1, FOREIGN] = FOREIGN
        nodes = {"": 0}
        for piece, piece_id in piece_ids.items():
            for size in range(1, len(piece) + 1):
                self.endings[-size, piece_id] = piece_ids.get(piece[-size:], NO_PIECE)
                nodes.setdefault(piece[:size], len(nodes))
        # Vocabulary trie: edge n is keyed by (parent node, character) and leads to node n + 1.
        self.branches = pd.Index(
            [nodes[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in nodes if prefix]
        )
        self.node_pieces = np.array(
            [piece_ids.get(prefix, NO_PIECE) for prefix in nodes], np.int32
        )
        self._known_choices = cache(self._choices)
        self._known_to_survive = lru_cache(MAX_SCALAR_CACHE_ENTRIES)(
            self._survives_merging
        )

    def _choices(self, longest_piece: int) -> list[tuple[int, int, float]]:
        """Return the ID, length and score of each piece that is a suffix of `longest_piece`, longest first."""
        pieces = [
            piece
            for piece in self.endings[:, longest_piece].tolist()
            if piece != NO_PIECE
        ]
        return list(
            zip(pieces, self.lengths[pieces].tolist(), self.gains[pieces].tolist())
        )

    def _survives_merging(self, transition: int) -> bool:
        """Return whether BPE reproduces the two pieces encoded in `transition` from their concatenated text."""
        pair = [
            piece
            for piece_id in divmod(transition, len(self.pieces))
            if (piece := self.pieces[piece_id])
        ]
        symbols = list("".join(pair))
        while True:
            ranks = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best := max(ranks, default=-math.inf)) == -math.inf:
                return symbols == pair
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _may_follow(
        self, prev_pieces: np.ndarray, next_pieces: np.ndarray
    ) -> np.ndarray:
        """Return a mask of valid BPE transitions. Each cache slot holds a tag to detect collisions and a result bit."""
        transitions = prev_pieces.astype(np.int64) * len(self.pieces) + next_pieces
        tags, slots = np.divmod(transitions, TRANSITION_CACHE_SLOTS)
        entries = self.verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != tags)):
            distinct, inverse = np.unique(transitions[misses], return_inverse=True)
            is_valid = np.array([*map(self._survives_merging, distinct.tolist())])
            self.verdicts[slots[misses]] = entries[misses] = (
                tags[misses] << 1 | is_valid[inverse]
            )
        return entries & 1 == 1

    def _longest_pieces(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the longest piece ending at each character, without crossing segment boundaries."""
        longest = np.full(len(code_points), FOREIGN, np.int32)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = True
        positions = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        while len(positions):
            nodes = self.branches.get_indexer(nodes << 21 | code_points[positions]) + 1
            matched = np.flatnonzero(self.node_pieces[nodes] != NO_PIECE)
            longest[positions[matched]] = self.node_pieces[nodes[matched]]
            active = np.flatnonzero((nodes > 0) & ~is_boundary[positions + 1])
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest

    def _extend(
        self, window: _Window, boundary: int, longest_pieces: np.ndarray
    ) -> None:
        """Compute the best paths to `boundary`, breaking ties in favor of the longest last piece."""
        n_active = np.count_nonzero(window.sizes >= boundary)
        lookback = min(boundary, self.longest)
        row = boundary - window.first
        prev_cells = slice(row - lookback, row), slice(n_active)
        pieces = self.endings[-lookback:].take(
            longest_pieces[window.starts[:n_active] + boundary - 1], axis=1
        )
        totals = window.scores[prev_cells] + self.gains.take(pieces)
        if self.merges:
            edges = np.flatnonzero(pieces != NO_PIECE)
            totals.put(
                edges[
                    ~self._may_follow(
                        window.pieces[prev_cells].take(edges), pieces.take(edges)
                    )
                ],
                -math.inf,
            )
        best = totals.argmax(axis=0), np.arange(n_active)
        window.scores[row, :n_active], window.pieces[row, :n_active] = (
            totals[best],
            pieces[best],
        )

    def _meeting_points(self, window: _Window) -> np.ndarray:
        """Return each active segment's convergence point: the last boundary shared by all extendable paths."""
        columns = np.flatnonzero(window.sizes > window.last)
        heads = np.tile(window.last - np.arange(self.longest)[:, None], len(columns))
        while (is_ahead := heads > heads.min(axis=0)).any():
            heads -= (
                is_ahead * self.lengths[window.pieces[heads - window.first, columns]]
            )
        return heads[0]

    def _trace_back(
        self, window: _Window, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        columns = np.arange(len(ends))
        while (is_uncommitted := ends > window.committed[columns]).any():
            columns = columns[is_uncommitted]
            ends = ends[is_uncommitted]
            pieces = window.pieces[ends - window.first, columns]
            yield window.starts[columns] + ends - 1, pieces
            ends = ends - self.lengths[pieces]

    def search(
        self, code_points: np.ndarray, offsets: np.ndarray, max_size: float = math.inf
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the best paths as (last character positions, piece IDs), skipping segments longer than `max_size`.

        The next piece can only start at one of the last `longest` boundaries. Once the paths to all of them converge
        at one boundary, later text cannot change the prefix before it, so that prefix is yielded and discarded. If
        they do not converge, the window doubles before the next check, which keeps the running time linear.
        """
        longest_pieces = self._longest_pieces(code_points, offsets)
        window = _Window.before(offsets, max_size)
        while len(window.sizes):
            n_processed = window.last
            window.grow(max(self.longest, n_processed - window.first))
            for boundary in range(
                n_processed + 1, min(window.last, window.sizes[0]) + 1
            ):
                self._extend(window, boundary, longest_pieces)
            commit_points = self._meeting_points(window)
            yield from self._trace_back(
                window,
                np.concatenate([commit_points, window.sizes[len(commit_points) :]]),
            )
            window = window.after(commit_points)

    def search_alone(self, longest_pieces: Iterable[int]) -> Iterator[int]:
        """Yield one segment's piece IDs, given the longest piece ending at each character. Scalar form of `search`."""
        window = [(0.0, NO_PIECE, 1)]
        next_check = 2 * self.longest

        def backtrack(row: int) -> list[int]:
            path = []
            while row:
                _, piece, length = window[row]
                path.append(piece)
                row -= length
            return path[::-1]

        for longest_piece in longest_pieces:
            best = -math.inf, NO_PIECE, 1
            for piece, length, piece_score in self._known_choices(longest_piece):
                path_score, prev_piece, _ = window[-length]
                transition = prev_piece * len(self.pieces) + piece
                if path_score + piece_score > best[0] and (
                    not self.merges or self._known_to_survive(transition)
                ):
                    best = path_score + piece_score, piece, length
            window.append(best)
            if len(window) >= next_check:
                heads = set(range(len(window) - self.longest, len(window)))
                while len(heads) > 1:
                    heads.remove(furthest := max(heads))
                    heads.add(furthest - window[furthest][2])
                yield from backtrack(commit_point := heads.pop())
                del window[:commit_point]
                next_check = 2 * len(window)
        yield from backtrack(len(window) - 1)

    def best_pieces(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each character from `to_code_points`, or `NO_PIECE` if none does."""
        piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
        sizes = np.diff(offsets)
        max_size = np.sort(sizes[sizes > SHORT_STRETCH])[:-MIN_COMPANY].max(
            initial=SHORT_STRETCH
        )
        for end_positions, pieces in self.search(code_points, offsets, max_size):
            piece_ids[end_positions] = pieces
        for start, size in zip(offsets[:-1][sizes > max_size], sizes[sizes > max_size]):
            longest_pieces = self._longest_pieces(
                code_points[start : start + size], np.array([0, size])
            )
            pieces = np.fromiter(
                self.search_alone(memoryview(longest_pieces)), np.int32
            )
            piece_ids[start + np.cumsum(self.lengths[pieces]) - 1] = pieces
        return piece_ids
