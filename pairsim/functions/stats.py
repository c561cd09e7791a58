"""Aggregate metrics for evaluating predictions against labels."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.functions.columns import ColumnOrName, to_column

GRID_STEPS = 1024


def absolute_error(
    prediction: ColumnOrName = "prediction", label: ColumnOrName = "label"
) -> Column:
    return F.abs(to_column(prediction).cast("double") - to_column(label))


def mean_absolute_error(
    prediction: ColumnOrName = "prediction", label: ColumnOrName = "label"
) -> Column:
    return F.avg(absolute_error(prediction, label))


def correlation_from_moments(
    covariance: Column, variance_x: Column, variance_y: Column, both_vary: Column
) -> Column:
    """Compute Pearson's r from second moments, clamped to [-1, 1]; null unless `both_vary` is true."""
    r = F.try_divide(covariance, F.sqrt(variance_x) * F.sqrt(variance_y))
    return F.when(both_vary, r / F.greatest(F.abs(r), F.lit(1.0)))


def correlation(x: ColumnOrName = "prediction", y: ColumnOrName = "label") -> Column:
    """Compute Pearson's r over rows where both values are non-null; null if either column is constant.

    Spark's `corr` fails on a constant column in ANSI mode, and merging partial variances of a constant can
    give a result slightly above zero, so constant columns are detected exactly by comparing min and max.
    """
    x, y = to_column(x), to_column(y)
    x, y = F.when(F.isnotnull(y), x), F.when(F.isnotnull(x), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return correlation_from_moments(
        F.covar_pop(x, y), F.var_pop(x), F.var_pop(y), both_vary
    )


def precise(
    spread: Callable[[Column], Column], prediction: ColumnOrName = "prediction"
) -> Column:
    """Compute a shift-invariant aggregate, such as `correlation`, accurately even for near-constant predictions.

    When a collapsed model's predictions differ only in their low-order bits, rounding error in the running mean
    depends on row order and is visible at the nine decimal places used to rank models. For numerical stability,
    such predictions are first centered on the nearest grid point.
    """
    prediction = to_column(prediction).cast("double")
    grid_point = F.rint(prediction * GRID_STEPS) / GRID_STEPS
    is_near_constant = F.min(grid_point) == F.max(grid_point)
    return F.when(is_near_constant, spread(prediction - grid_point)).otherwise(
        spread(prediction)
    )
