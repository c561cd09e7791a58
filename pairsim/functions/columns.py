"""Column name helpers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks so that dots (e.g. in CSV headers) are not parsed as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
