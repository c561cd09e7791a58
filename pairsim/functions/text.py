"""Word splitting and text concatenation. No case folding, trimming or normalization is applied."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.defaults import SEP, TEXT_COLUMNS
from pairsim.functions.columns import ColumnOrName, to_column

WORD_CHAR_PATTERN = r"\P{IsWhite_Space}"
WORD_PATTERN = WORD_CHAR_PATTERN + "+"


def words(text: ColumnOrName) -> Column:
    """Split text into words on Unicode whitespace, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_words(text: ColumnOrName) -> Column:
    """Return whether the text is non-blank, or null for null input."""
    return to_column(text).rlike(WORD_CHAR_PATTERN)


def concat_text_columns(cols: Sequence[str] = TEXT_COLUMNS, sep: str = SEP) -> Column:
    """Concatenate columns with a literal separator. Nulls raise an error, as `concat_ws` would silently skip them."""
    parts = [
        F.coalesce(name, F.raise_error(f"cannot join a null {name}")) for name in cols
    ]
    return F.concat_ws(sep, *parts)
