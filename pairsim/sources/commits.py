"""Atomic, versioned commits for resumable jobs. Output becomes visible only once it is complete."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pairsim.sources import files

MARKER_SUFFIX = ".done"

# Number of superseded versions to retain for readers that may still be using them.
KEPT_VERSIONS = 10


class CommitConflictError(RuntimeError):
    """Raised when two writers commit the same version to one log."""


class CommitLog:
    """A folder with one subfolder per write attempt and a marker file next to each committed attempt.

    Nothing is renamed or overwritten, so this is safe on object stores, and committed data stays readable if the job
    is interrupted at any point. If two writers commit the same version, at most one succeeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[tuple[int, str]] = []

    def finished(self) -> dict[int, str]:
        """Return the folder of each committed version, in ascending version order."""
        folders = {}
        for name in files.children(self.spark, self.path):
            if name.endswith(MARKER_SUFFIX):
                version = int(name.split("-")[0])
                folder = f"{self.path}/{name.removesuffix(MARKER_SUFFIX)}"
                if folders.setdefault(version, folder) != folder:
                    raise CommitConflictError(
                        f"two writers took number {version}: {folders[version]} and {folder}"
                    )
        return folders

    def last(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.finished(), default=-1)

    @contextmanager
    def attempt(self, version: int) -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an error.

        Each writer checks for conflicts only after writing its own marker, so at least one of two will detect them.
        """
        folder = f"{self.path}/{version:012d}-{uuid.uuid4().hex}"
        yield folder
        files.write_bytes(self.spark, folder + MARKER_SUFFIX, b"")
        try:
            self.finished()
        except CommitConflictError:
            files.delete_owned_path(self.spark, folder + MARKER_SUFFIX)
            raise
        self._written.append((version, folder))

    def retire(self, before: int) -> None:
        """Delete this instance's superseded commits older than version `before`. Commits from earlier runs are kept."""
        for version, folder in self._written:
            if version < before:
                files.delete_owned_path(self.spark, folder + MARKER_SUFFIX)
                files.delete_owned_path(self.spark, folder)
        self._written = [
            (version, folder) for version, folder in self._written if version >= before
        ]


def record_or_validate_settings(
    job_log: CommitLog, settings: Mapping[str, object], resume: bool = True
) -> None:
    """Record the job's settings or, when resuming from existing commits, validate them against the recorded ones."""
    settings_log = CommitLog(job_log.spark, f"{job_log.path}/settings")
    content = json.dumps(settings, default=repr)
    if not (resume and job_log.finished() and settings_log.finished()):
        with settings_log.attempt(settings_log.last() + 1) as path:
            files.write_bytes(job_log.spark, path, content.encode())
        return
    saved = json.loads(
        files.read_bytes(job_log.spark, settings_log.finished()[settings_log.last()])
    )
    current = json.loads(content)
    changes = [
        f"{name} was {saved.get(name)!r} and is now {current.get(name)!r}"
        for name in saved | current
        if saved.get(name) != current.get(name)
    ]
    if changes:
        raise ValueError(
            f"cannot resume {job_log.path} with other settings ({'; '.join(changes)}); use a new folder"
        )


class TableCommitLog(CommitLog):
    """A commit log whose commits are Parquet datasets with a shared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def write(self, version: int, df: DataFrame) -> None:
        with self.attempt(version) as folder:
            df.write.parquet(folder)

    def append(self, df: DataFrame) -> None:
        self.write(self.last() + 1, df)

    def replace(self, df: DataFrame) -> None:
        """Commit `df` as the snapshot that `read_last` returns, and expire old versions."""
        self.append(df)
        self.retire(self.last() - KEPT_VERSIONS)

    def read(self, after: int = -1) -> DataFrame:
        """Read all committed versions greater than `after`."""
        return self._read(
            folder for version, folder in self.finished().items() if version > after
        )

    def read_one(self, version: int) -> DataFrame:
        """Read a single version. The result is empty if that version is not committed."""
        return self._read(
            folder
            for committed, folder in self.finished().items()
            if committed == version
        )

    def read_last(self) -> DataFrame:
        return self.read_one(self.last())

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)
