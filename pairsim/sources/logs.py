"""Incrementally process an append-only log by sequence number, resuming from the last checkpoint."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.sources import files
from pairsim.sources.commits import CommitLog

# Number of watermarks to retain. A row that is late by more runs than this causes the whole log to be reprocessed.
KEPT_MARKS = 16


def _prefix_checksums(
    log_df: DataFrame, number: str, watermarks: list[int]
) -> tuple[int | None, dict[int, int]]:
    """Return the maximum sequence number, and checksums of the sequence numbers up to it and up to each watermark."""
    seq_hash = F.xxhash64(F.col(number).cast("long")).cast("decimal(38, 0)")
    prefix_sums = [
        F.sum(F.when(F.col(number) <= watermark, seq_hash)) for watermark in watermarks
    ]
    max_seq, *checksums = log_df.agg(
        F.max(number), *prefix_sums, F.sum(seq_hash)
    ).first()
    return max_seq, {
        watermark: int(checksum or 0)
        for watermark, checksum in zip([*watermarks, max_seq], checksums)
    }


def process_log_increment(
    log_df: DataFrame,
    number: str,
    path: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call `process_batch` with the rows not yet processed under the checkpoint at `path`, if there are any.

    Each call saves a watermark at the maximum `number`, with a checksum of the sequence numbers up to it. The next call
    resumes from the highest watermark whose checksum still matches, so late rows below a watermark are not missed.
    Rows after the resume point are then replayed, as they are after a failure, so `process_batch` must be idempotent.

    Only the `number` column is read for older rows. It must never be null, and a row must not change once numbered.
    """
    spark = log_df.sparkSession
    checkpoint_log = CommitLog(spark, path)
    commits = checkpoint_log.finished()
    saved_checksums = (
        dict(json.loads(files.read_bytes(spark, commits[max(commits)])))
        if commits
        else {}
    )
    max_seq, checksums = _prefix_checksums(log_df, number, list(saved_checksums))
    valid_watermarks = [
        watermark
        for watermark, checksum in saved_checksums.items()
        if checksums[watermark] == checksum
    ]
    if max_seq is None or any(watermark >= max_seq for watermark in valid_watermarks):
        return
    process_batch(
        log_df.filter(F.col(number) > max(valid_watermarks))
        if valid_watermarks
        else log_df
    )
    with checkpoint_log.attempt(max(commits, default=-1) + 1) as checkpoint_path:
        files.write_bytes(
            spark,
            checkpoint_path,
            json.dumps(sorted(checksums.items())[-KEPT_MARKS:]).encode(),
        )
