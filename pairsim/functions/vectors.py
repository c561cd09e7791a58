"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.functions.columns import ColumnOrName, to_column


def masked(vectors: ColumnOrName, mask: ColumnOrName) -> Column:
    """Select the vectors whose mask value is 1. They do not need to be contiguous."""
    return F.filter(vectors, lambda _, index: F.get(mask, index) == 1)


def count_ones(mask: ColumnOrName) -> Column:
    return F.array_size(mask) - F.array_size(F.array_remove(mask, 1))


def mean_vector(vectors: ColumnOrName, mask: ColumnOrName | None = None) -> Column:
    """Return the element-wise mean of the vectors, optionally only those with mask 1; null if there are none."""
    dim = F.array_size(F.get(vectors, 0))
    count = F.array_size(vectors) if mask is None else count_ones(mask)
    vector_sum = F.aggregate(
        to_column(vectors) if mask is None else masked(vectors, mask),
        F.array_repeat(F.lit(0.0), dim),
        lambda acc, vector: F.zip_with(acc, vector, lambda x, y: x + y),
    )
    return F.when(
        count > 0,
        F.zip_with(vector_sum, F.array_repeat(count, dim), lambda x, n: x / n),
    )


def has_direction(vector: ColumnOrName) -> Column:
    """Return whether the vector has a nonzero element, or null for null input."""
    return F.exists(vector, lambda x: x != 0)


def unit_vector(vector: ColumnOrName) -> Column:
    """L2-normalize a vector. The vector must be nonzero."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.transform(vector, lambda x: x / F.sqrt(squared_norm)),
    )


def angle_between(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the angle between two unit vectors. Unlike acos of the dot product, this is accurate near 0 and pi."""

    def combined_norm(sign: int) -> Column:
        combined = F.zip_with(a, b, lambda x, y: x.cast("double") + sign * y)
        return F.sqrt(F.aggregate(combined, F.lit(0.0), lambda acc, x: acc + x * x))

    return 2 * F.atan2(combined_norm(-1), combined_norm(1))
