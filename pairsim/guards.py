"""Fail-fast validation checks with actionable error messages."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TableTooLargeError(ValueError):
    """Raised when a table exceeds the size limit for loading it on a single node."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the input has {df.columns}")


def require_unique(df: DataFrame, key: str) -> None:
    violation = (
        df.groupBy(key).count().filter((F.col("count") > 1) | F.isnull(key)).first()
    )
    if violation:
        raise ValueError(
            f"{key} must be unique and never null, but {violation[0]!r} occurs in {violation[1]} rows"
        )


def require_positive(**settings: float) -> None:
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be above 0, not {value}")


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a model-definition table to the driver. Raise rather than truncate if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TableTooLargeError(f"{description} has more than {max_rows:,} rows")
    return table
