"""Storage layout of a keyed table: keys are hashed into buckets, each stored as a few Parquet segments.

In binary, a bucket ID is a 1 followed by the hash prefix that its keys share. Bucket 1 therefore holds all keys, and
any bucket b can be split into 2b and 2b + 1 without affecting the others (extendible hashing, Fagin et al., 1979).
"""

import json
from collections.abc import Collection, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.functions.columns import quote_column_names

ROOT_BUCKET = 1

# A key's slot is this many leading bits of its hash, so a range of slots maps to adjacent buckets.
SLOT_BITS = 30
ALL_SLOTS = range(2**SLOT_BITS)

# A segment is compacted only when the newer segments total at least this fraction of its row count.
COMPACTION_RATIO = 0.5


class Segment(NamedTuple):
    """A subfolder of the table in which every key is unique."""

    folder: str
    n_rows: int


# Maps each bucket to its segments, oldest first.
Manifest = dict[int, list[Segment]]


def parse_manifest(content: bytes) -> Manifest:
    return {
        int(bucket): [Segment(*segment) for segment in segments]
        for bucket, segments in json.loads(content).items()
    }


def count_rows(pieces: Sequence[Segment]) -> int:
    return sum(segment.n_rows for segment in pieces)


def bucket_for_key(key_cols: Sequence[str], buckets: Collection[int]) -> Column:
    """Return the bucket ID for each row's key. `buckets` must cover the hash space without overlap."""
    hash_expr = f"shiftrightunsigned(xxhash64({', '.join(quote_column_names(key_cols))}), 2) | {2**62}L"
    when_clauses = []
    for bit_length, bucket_ids in groupby(sorted(buckets), int.bit_length):
        prefix_expr = f"shiftright({hash_expr}, {63 - bit_length})"
        when_clauses.append(
            f"WHEN {prefix_expr} IN ({', '.join(map(str, bucket_ids))}) THEN {prefix_expr}"
        )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def slot_for_key(key_cols: Sequence[str]) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(*quote_column_names(key_cols)), 64 - SLOT_BITS
    ).cast("int")


def slot_ranges(n_ranges: int) -> list[range]:
    """Partition all slots into `n_ranges` evenly sized ranges."""
    n_slots = len(ALL_SLOTS)
    return [
        range(n_slots * i // n_ranges, n_slots * (i + 1) // n_ranges)
        for i in range(n_ranges)
    ]


def share(bucket: int, n_keys: int) -> int:
    """Estimate how many of `n_keys` keys hash to `bucket`."""
    return n_keys >> (bucket.bit_length() - 1)


def split(bucket: int, n_rows: int, bucket_rows: int) -> range:
    """Split `bucket` into the fewest buckets that each hold about `bucket_rows` rows or fewer, and return their IDs."""
    levels = ((n_rows - 1) // bucket_rows).bit_length()
    return range(bucket << levels, (bucket + 1) << levels)


def count_segments_to_keep(pieces: Sequence[Segment], max_segments: int) -> int:
    """Return how many of the oldest segments to keep when compacting the rest, leaving at most `max_segments`."""
    n_kept = max_segments - 1
    while (
        n_kept
        and count_rows(pieces[n_kept:]) >= COMPACTION_RATIO * pieces[n_kept - 1].n_rows
    ):
        n_kept -= 1
    return n_kept
