"""A persistent table that supports upserts and keeps the latest row for each key."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsim.functions.columns import unique_column_name
from pairsim.functions.numbers import div
from pairsim.guards import require_positive
from pairsim.operators.selection import get_latest_records
from pairsim.operators.side_table import MaterializedTable
from pairsim.operators.sieve import BloomFilter
from pairsim.session import get_shuffle_partitions
from pairsim.sources import buckets, files
from pairsim.sources.buckets import Manifest, Segment, count_rows
from pairsim.sources.commits import KEPT_VERSIONS, CommitLog
from pairsim.sources.sinks import COMPACT_CODEC

ROWS_PER_BUCKET = 2**24
MAX_PIECES = 6


class KeyedTable:
    """A merge-on-read table where the highest `version` per key wins, so stale or duplicate rows have no effect.

    A manifest lists the segments of each hash bucket, and a merge appends a segment to each affected bucket. Once a
    bucket exceeds `max_pieces` segments, the newest are compacted into one; a large old segment is included only when
    they reach half its size. Merge cost therefore scales with the incoming data, not the table. A bucket that outgrows
    `bucket_rows` is split independently. With `max_pieces=1` every affected bucket is rewritten (copy-on-write), and
    reads are plain scans.

    New segments become visible only when a manifest is committed, so an interrupted write leaves the previous snapshot
    readable. If two writers start from the same manifest, one fails with `CommitConflictError` and can retry its merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        bucket_rows: int = ROWS_PER_BUCKET,
        max_pieces: int = MAX_PIECES,
    ):
        require_positive(bucket_rows=bucket_rows, max_pieces=max_pieces)
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key, self.version = list(key), list(version)
        self.bucket_rows = bucket_rows
        self.max_pieces = max_pieces
        self.manifests = CommitLog(spark, f"{path}/manifests")
        # Maps each segment written by this instance to the latest commit known to reference it.
        self._written: dict[Segment, int] = {}

    def exists(self) -> bool:
        """Return whether any merge has been committed, even an empty one."""
        return bool(self.manifests.finished())

    def manifest(self) -> Manifest:
        return self._current()[1]

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, evaluating it only once."""
        commit_id, manifest = self._current()
        manifest = self._commit(
            commit_id + 1, manifest, self._typed(updates_df, self.schema.names)
        )
        self._fold(commit_id + 2, manifest, self._overgrown(manifest))

    def make_room(self, n_keys: int) -> None:
        """Split and compact buckets before adding `n_keys` keys, so that the new rows need not be written twice."""
        commit_id, manifest = self._current()
        self._fold(commit_id + 1, manifest, self._overgrown(manifest, n_keys), n_keys)

    def add(
        self,
        keys_df: DataFrame,
        build_rows: Callable[[DataFrame], DataFrame],
        slots: range = buckets.ALL_SLOTS,
    ) -> DataFrame:
        """Write the row that `build_rows` produces for each key.

        The keys must be distinct, and their `buckets.slot_for_key` must be in `slots`.

        Only the keys are shuffled, and each row is computed and written once. No bucket is compacted or split, so call
        `make_room` first. Returns the written rows, which stay readable until the next compaction.
        """
        (commit_id, manifest), n_partitions = self._current(), get_shuffle_partitions(
            self.spark
        )
        partition_id = div(
            (buckets.slot_for_key(self.key).cast("long") - slots.start) * n_partitions,
            len(slots),
        ).cast("int")
        df = self._typed(
            build_rows(
                self._typed(keys_df, self.key).repartitionById(
                    n_partitions, partition_id
                )
            ),
            self.schema.names,
        )
        new_manifest = self._commit(commit_id + 1, manifest, df, arranged=True)
        return self._scan(
            segments[-1]
            for bucket, segments in new_manifest.items()
            if segments != manifest[bucket]
        )

    def compact(self) -> None:
        """Compact every bucket that has multiple segments, so that reads are plain scans."""
        commit_id, manifest = self._current()
        self._fold(
            commit_id + 1,
            manifest,
            {bucket: 0 for bucket, segments in manifest.items() if len(segments) > 1},
        )

    def read(self) -> DataFrame:
        """Return the latest row per key. Rows in a base (oldest) segment are shuffled only if they may be superseded."""
        bucket_segments = self.manifest().values()
        compacted_df = self._scan(
            segments[0] for segments in bucket_segments if len(segments) == 1
        )
        base_segments = [
            segments[0] for segments in bucket_segments if len(segments) > 1
        ]
        delta_segments = [
            segment for segments in bucket_segments for segment in segments[1:]
        ]
        if not delta_segments:
            return compacted_df
        if count_rows(delta_segments) >= buckets.COMPACTION_RATIO * count_rows(
            base_segments
        ):
            return compacted_df.union(
                self._winners(self._scan(base_segments + delta_segments))
            )
        key_col = unique_column_name("key", compacted_df)
        changed_keys = MaterializedTable(
            self._scan(delta_segments).select(F.struct(*self.key).alias(key_col)),
            "changed-keys",
        )
        base_df = self._scan(base_segments).withColumn(key_col, F.struct(*self.key))
        unmatched_df, matched_df = (
            changed_keys.join_sparsely(base_df, [key_col], how).drop(key_col)
            for how in ("anti", "semi")
        )
        return compacted_df.union(unmatched_df).union(
            self._winners(matched_df.union(self._scan(delta_segments)))
        )

    def find(self, lookup_keys: MaterializedTable) -> DataFrame:
        """Return the latest rows for `lookup_keys`, reading only the buckets they hash to.

        The larger side of the join (stored rows or lookup keys) is prefiltered to avoid shuffling unmatched rows.
        """
        manifest = self.manifest()
        if len(manifest) > 1:
            buckets_df = (
                self._typed(lookup_keys.rows, self.key)
                .select(buckets.bucket_for_key(self.key, manifest))
                .distinct()
            )
            manifest = {bucket: manifest[bucket] for (bucket,) in buckets_df.collect()}
        stored_df = self._scan(
            segment for segments in manifest.values() for segment in segments
        )
        if lookup_keys.is_small or lookup_keys.n_rows <= (
            n_stored := sum(map(count_rows, manifest.values()))
        ):
            matched_df = lookup_keys.join_sparsely(stored_df, self.key, "semi").select(
                self.schema.names
            )
        else:
            join_key = F.struct(*self.key)
            flag_col = unique_column_name("passes", stored_df)
            candidates_df = (
                BloomFilter(stored_df, join_key, n_stored)
                .mark(self._typed(lookup_keys.rows, self.key), join_key, flag_col)
                .filter(flag_col)
            )
            matched_df = stored_df.join(candidates_df, self.key, "semi").select(
                self.schema.names
            )
        return (
            self._winners(matched_df)
            if any(len(segments) > 1 for segments in manifest.values())
            else matched_df
        )

    def _current(self) -> tuple[int, Manifest]:
        if not (commits := self.manifests.finished()):
            return -1, {buckets.ROOT_BUCKET: []}
        return max(commits), buckets.parse_manifest(
            files.read_bytes(self.spark, commits[max(commits)])
        )

    def _typed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select `columns` and cast them to the table's schema, because a key's hash depends on its type."""
        return df.select(
            [F.col(name).cast(self.schema[name].dataType) for name in columns]
        )

    def _scan(self, segments: Iterable[Segment]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{segment.folder}" for segment in segments)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.key, self.version)

    def _overgrown(self, manifest: Manifest, n_incoming: int = 0) -> dict[int, int]:
        """Map each bucket that needs compaction to the number of segments it keeps.

        `n_incoming` is the number of new keys expected across all buckets.
        """
        keep_counts = {}
        for bucket, segments in manifest.items():
            if (
                count_rows(segments) + buckets.share(bucket, n_incoming)
                > 2 * self.bucket_rows
            ):
                keep_counts[bucket] = 0
            elif len(segments) > self.max_pieces:
                keep_counts[bucket] = buckets.count_segments_to_keep(
                    segments, self.max_pieces
                )
        return keep_counts

    def _fold(
        self,
        commit_id: int,
        manifest: Manifest,
        keep_counts: Mapping[int, int],
        n_incoming: int = 0,
    ) -> None:
        """Compact all but the oldest `keep_counts[bucket]` segments per bucket. A bucket that keeps none may be split."""
        new_manifest, to_compact = dict(manifest), []
        for bucket, n_kept in keep_counts.items():
            segments = new_manifest.pop(bucket)
            n_rows = count_rows(segments) + buckets.share(bucket, n_incoming)
            target_buckets = (
                [bucket] if n_kept else buckets.split(bucket, n_rows, self.bucket_rows)
            )
            new_manifest |= {target: segments[:n_kept] for target in target_buckets}
            to_compact += segments[n_kept:]
        if keep_counts:
            self._commit(commit_id, new_manifest, self._scan(to_compact))

    def _commit(
        self, commit_id: int, manifest: Manifest, df: DataFrame, arranged: bool = False
    ) -> Manifest:
        """Write the latest row per key in `df` as new bucket segments, and commit the updated manifest.

        Set `arranged` if `df` is already deduplicated by key and each of its partitions spans few buckets.
        """
        folder = f"pieces/{commit_id:012d}-{uuid.uuid4().hex}"
        new_segments = self._write_pieces(
            folder, manifest, df if arranged else self._winners(df), arranged
        )
        manifest = manifest | {
            bucket: [*manifest[bucket], segment]
            for bucket, segment in new_segments.items()
        }
        with self.manifests.attempt(commit_id) as path:
            files.write_bytes(self.spark, path, json.dumps(manifest).encode())
        self._written |= dict.fromkeys(new_segments.values(), commit_id)
        self._retire(commit_id, manifest)
        return manifest

    def _write_pieces(
        self, folder: str, manifest: Manifest, df: DataFrame, arranged: bool
    ) -> dict[int, Segment]:
        """Write one segment under `folder` for each bucket that receives rows.

        If the table has a single bucket, rows are counted during the write.
        """
        path = f"{self.path}/{folder}"
        bucket_col = unique_column_name("bucket", df)
        if len(manifest) == 1:
            (only_bucket,), observation = manifest, Observation()
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.parquet(
                f"{path}/{bucket_col}={only_bucket}", compression=COMPACT_CODEC
            )
            row_counts = [(only_bucket, observation.get["rows"])]
        else:
            bucketed_df = df.withColumn(
                bucket_col, buckets.bucket_for_key(self.key, manifest)
            )
            bucketed_df = (
                bucketed_df if arranged else bucketed_df.hint("rebalance", bucket_col)
            )
            bucketed_df.write.partitionBy(bucket_col).parquet(
                path, compression=COMPACT_CODEC
            )
            row_counts = (
                self.spark.read.schema(bucketed_df.schema)
                .parquet(path)
                .groupBy(bucket_col)
                .count()
                .collect()
            )
        return {
            bucket: Segment(f"{folder}/{bucket_col}={bucket}", n_rows)
            for bucket, n_rows in row_counts
            if n_rows
        }

    def _retire(self, commit_id: int, manifest: Manifest) -> None:
        """Delete this instance's expired manifests and unreferenced segments. Segments from earlier runs are kept."""
        live_segments = {
            segment for segments in manifest.values() for segment in segments
        }
        self._written |= dict.fromkeys(live_segments & self._written.keys(), commit_id)
        self.manifests.retire(before=commit_id - KEPT_VERSIONS)
        for segment in [
            segment
            for segment, last_seen in self._written.items()
            if last_seen < commit_id - KEPT_VERSIONS
        ]:
            files.delete_owned_path(self.spark, f"{self.path}/{segment.folder}")
            del self._written[segment]
