"""Bootstrap confidence intervals for Pearson correlation, in a single pass over the rows."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import SEED
from pairsim.functions.draws import Draws, stable_seed
from pairsim.operators.metrics import COLUMN_AGGREGATES, compute_moments

NUM_BUCKETS = 4096
MIN_ROWS = 30


def _compute_resample_correlations(
    buckets: pd.DataFrame, sample_counts: np.ndarray
) -> np.ndarray:
    """Compute each resample's correlation from its per-bucket sample counts, or NaN where it is undefined."""
    n = buckets["n"].to_numpy()
    weights = sample_counts * n / (sample_counts @ n)[:, None]
    deviations, variances = {}, []
    for variable in "xy":
        mean, variance, minimum, maximum = (
            buckets[[f"{variable}_{name}" for name in COLUMN_AGGREGATES]].to_numpy().T
        )
        deviations[variable] = mean - (weights @ mean)[:, None]
        has_variance = np.where(sample_counts, minimum, np.inf).min(1) < np.where(
            sample_counts, maximum, -np.inf
        ).max(1)
        variances.append(
            np.where(
                has_variance,
                (weights * (variance + deviations[variable] ** 2)).sum(1),
                np.nan,
            )
        )
    covariance = (
        weights * (buckets["covariance"].to_numpy() + deviations["x"] * deviations["y"])
    ).sum(1)
    return np.clip(covariance / np.sqrt(variances).prod(0), -1, 1)


def bootstrap_pearson_interval(
    scored: DataFrame,
    by: Sequence[str] = ("model",),
    confidence_level: float = 0.95,
    n_resamples: int = 500,
    seed: int = SEED,
    row_key: str = "pair_no",
) -> DataFrame:
    """Return each group's `n`, exact `pearson`, and a percentile confidence interval from `low` to `high`.

    Rows are hashed into `NUM_BUCKETS` buckets per group, and only the buckets' moments are resampled. A small
    group has about one row per bucket, which is the standard bootstrap; for a large one, random buckets are
    independent samples and give the same variance. Groups with fewer than `MIN_ROWS` rows get null bounds.
    """

    def compute_interval(key, buckets):
        buckets = buckets.sort_values("bucket")
        n_buckets = len(buckets)
        rng = np.random.default_rng(stable_seed(seed, *map(str, key)))
        sample_counts = [
            np.bincount(rng.integers(n_buckets, size=n_buckets), minlength=n_buckets)
            for _ in range(n_resamples)
        ]
        correlations = _compute_resample_correlations(
            buckets, np.array([np.ones(n_buckets), *sample_counts])
        )
        low, high = pd.Series(correlations[1:]).quantile(
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
        )
        return pd.DataFrame([[*key, buckets["n"].sum(), correlations[0], low, high]])

    rows = scored.dropna(subset=["prediction", "label"])
    bucketed = rows.withColumn(
        "bucket", Draws(seed, [row_key]).below(NUM_BUCKETS, "bucket")
    )
    schema = scored.select(*by).schema.add("n", "long")
    for name in ("pearson", "low", "high"):
        schema = schema.add(name, "double")
    intervals = (
        compute_moments(bucketed, [*by, "bucket"])
        .groupBy(*by)
        .applyInPandas(compute_interval, schema)
    )
    return intervals.withColumns(
        {
            bound: F.when(F.col("n") >= MIN_ROWS, F.col(bound))
            for bound in ("low", "high")
        }
    )
