"""Executor-side processing of CSV chunks: compute chunk statistics, or assemble lines into records.

Each `line` has a `chunk` ID, a non-empty flag (`filled`), and two flags for whether it ends inside quotes: `opens` if
it starts outside, and `stays_open` if it starts inside. A line thus preserves, toggles or resets the quote state,
where a reset gives the same end state regardless of the start state.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Size limit for the "lead" stored in a chunk's stats: its first record, or its part of a record that started earlier.
LEAD_BYTES = 4096

SCAN_RESULT_TYPE = pa.struct(
    {"ends_inside": pa.bool_(), "n_started": pa.int64(), "lead": pa.binary()}
)
CHUNK_LOCATION_FIELDS = {
    "chunk": pa.int64(),
    "split": pa.string(),
    "path": pa.binary(),
    "start": pa.int64(),
}
CHUNK_STATS_SCHEMA = pa.schema(
    {
        **CHUNK_LOCATION_FIELDS,
        "n_bytes": pa.int64(),
        "if_outside": SCAN_RESULT_TYPE,
        "if_inside": SCAN_RESULT_TYPE,
    }
)

RECORD_SCHEMA = "chunk BIGINT, number BIGINT, line BINARY, bytes_read BIGINT"


def _group_by_chunk(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_ids = batch["chunk"].to_numpy()
            boundaries = [
                0,
                *np.flatnonzero(chunk_ids[1:] != chunk_ids[:-1]) + 1,
                len(batch),
            ]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    return groupby(split_batches(), lambda batch: batch["chunk"][0].as_py())


def _count_bytes(lines: pa.Array) -> int:
    return len(lines) + (pc.sum(pc.binary_length(lines)).as_py() or 0)


def _join_record_lines(fragments: list[pa.Array]) -> bytes:
    return b"\n".join(line for fragment in fragments for line in fragment.to_pylist())


class _ChunkReader:
    """Tracks the quote state across a chunk's lines, from a known or assumed initial state."""

    def __init__(self, in_quotes: bool):
        self.inside, self.n_started = in_quotes, 0

    def follow(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Consume `batch`. Return the indices of rows that belong to a record, and the record offsets among them."""
        opens, stays_open, non_empty = (
            np.asarray(batch[name]) for name in ("opens", "stays_open", "filled")
        )
        n_toggles = np.cumsum(opens > stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(batch)), -1)
        )
        ends_in_quotes = (
            np.where(last_reset < 0, self.inside, (opens - n_toggles)[last_reset])
            + n_toggles
        ) % 2 == 1
        starts_in_quotes = np.append(self.inside, ends_in_quotes[:-1])
        line_indices = np.flatnonzero(non_empty | starts_in_quotes)
        offsets = np.flatnonzero(~starts_in_quotes[line_indices])
        self.inside, self.n_started = bool(ends_in_quotes[-1]), self.n_started + len(
            offsets
        )
        return line_indices, offsets


class _ChunkStats:
    """Accumulates a chunk's stats for one initial quote state. `lead` is its first full or partial record."""

    def __init__(self, in_quotes: bool, max_lead_bytes: float):
        self.reader = _ChunkReader(in_quotes)
        self.starts_in_lead = 0 if in_quotes else 1
        self.lead, self.room = [], max_lead_bytes

    def add(self, batch: pa.RecordBatch) -> None:
        starts_left = self.starts_in_lead - self.reader.n_started
        line_indices, offsets = self.reader.follow(batch)
        if starts_left >= 0 and self.room >= 0:
            self.lead.append(
                batch["line"].take(
                    line_indices[
                        : offsets[starts_left] if starts_left < len(offsets) else None
                    ]
                )
            )
            self.room -= _count_bytes(self.lead[-1])

    def result(self) -> tuple[bool, int, bytes | None]:
        return (
            self.reader.inside,
            self.reader.n_started,
            _join_record_lines(self.lead) if self.room >= 0 else None,
        )


def tally_chunks(
    long_leads: Mapping[int, bool], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one `CHUNK_STATS_SCHEMA` row per chunk.

    `long_leads` maps chunk IDs to whether they start inside quotes. Those leads are exempt from `LEAD_BYTES`.
    """
    for chunk_id, chunk_batches in _group_by_chunk(batches):
        chunk_stats = [
            _ChunkStats(
                in_quotes,
                math.inf if long_leads.get(chunk_id) == in_quotes else LEAD_BYTES,
            )
            for in_quotes in (False, True)
        ]
        n_bytes = 0
        for batch in chunk_batches:
            n_bytes += _count_bytes(batch["line"])
            for stats in chunk_stats:
                stats.add(batch)
        values = [
            *(batch[name][0].as_py() for name in CHUNK_LOCATION_FIELDS),
            n_bytes,
            *(stats.result() for stats in chunk_stats),
        ]
        yield pa.record_batch([[value] for value in values], schema=CHUNK_STATS_SCHEMA)


def _build_record_batch(
    chunk_id: int, first_record_no: int, lines: pa.Array, bytes_read: int | None = None
) -> pa.RecordBatch:
    position_cols = {
        "chunk": np.full(len(lines), chunk_id),
        "number": first_record_no + np.arange(len(lines)),
    }
    bytes_read_col = pa.repeat(pa.scalar(bytes_read, pa.int64()), len(lines))
    return pa.record_batch(
        {**position_cols, "line": lines.cast(pa.binary()), "bytes_read": bytes_read_col}
    )


def cut_records(
    starting_inside: Collection[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start in each chunk, indexed by `number`.

    Only a chunk's last record has `bytes_read` set, and that record may continue in the next chunk.
    """
    for chunk_id, chunk_batches in _group_by_chunk(batches):
        reader = _ChunkReader(chunk_id in starting_inside)
        pending = []
        n_bytes = 0
        for batch in chunk_batches:
            n_bytes = n_bytes + _count_bytes(batch["line"])
            n_prior_records = reader.n_started
            line_indices, offsets = reader.follow(batch)
            lines = batch["line"].take(line_indices)
            if pending:
                pending.append(lines[: offsets[0] if len(offsets) else None])
            if len(offsets):
                if pending:
                    yield _build_record_batch(
                        chunk_id,
                        n_prior_records - 1,
                        pa.array([_join_record_lines(pending)]),
                    )
                complete_records = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, lines),
                    pa.scalar(b"\n", lines.type),
                )
                yield _build_record_batch(chunk_id, n_prior_records, complete_records)
                pending = [lines[offsets[-1] :]]
        if pending:
            yield _build_record_batch(
                chunk_id,
                reader.n_started - 1,
                pa.array([_join_record_lines(pending)]),
                n_bytes,
            )
