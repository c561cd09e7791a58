"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Each partition builds the spectrum of its own vectors by rank-one updates, and a tree aggregation merges the spectra
in the same way. A second pass projects all vectors onto the leading axes. The eigenpairs of that small covariance
(Rayleigh-Ritz) are free of the rounding error that accumulates over many updates. No vector is shuffled, and a task
holds one block of rows and a few square matrices.

A vector is valid unless it is null or contains a null, NaN or infinity. Vectors shorter than the longest, including
empty ones, are zero-padded. Vectors are not deduplicated, and other columns are ignored.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.arrays import from_matrix, flatten_with_lengths
from pairsim.functions.columns import ColumnOrName, to_column
from pairsim.functions.numbers import div, is_finite
from pairsim.guards import TableTooLargeError, require_positive
from pairsim.llm.spectra import Spectrum

DEFAULT_COMPONENTS = 16

# A spectrum of this width takes 128 MB.
MAX_WIDTH = 4096

ELEMENTS_PER_BLOCK = 2**21
MIN_TASK_ROWS = 10_000
FAN_IN = 6

# Oversample axes in the refinement pass, so that close eigenvalues around the last component can still be reordered.
EXTRA_COMPONENTS = 16

SPECTRUM_SCHEMA = (
    "n BIGINT, mean ARRAY<DOUBLE>, values ARRAY<DOUBLE>, axes ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    The rows of `components` are unit vectors in descending order of `variances`, each with its largest-magnitude
    entry positive. Variances are population variances (divided by `n`).
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """The matrix that maps centred vectors to whitened vectors."""
        return self.components.T / np.sqrt(self.variances)


def is_valid_vector(vector: ColumnOrName) -> Column:
    return F.coalesce(F.forall(vector, is_finite), F.lit(False))


def _select_valid_vectors(df: DataFrame, col: ColumnOrName) -> DataFrame:
    return df.filter(is_valid_vector(col)).select(to_column(col).alias("vector"))


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, lengths = flatten_with_lengths(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _iter_blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(_to_padded_matrix(batch["vector"], width))
        if sum(matrix.size for matrix in buffer) >= ELEMENTS_PER_BLOCK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _to_record_batch(spectrum: Spectrum) -> pa.RecordBatch:
    arrays = {
        name: from_matrix(getattr(spectrum, name).reshape(1, -1))
        for name in ("mean", "values", "axes")
    }
    return pa.record_batch({"n": [spectrum.n], **arrays})


def _merge_spectra(spectra: pa.Table) -> Spectrum:
    def to_spectrum(row: pa.StructScalar) -> Spectrum:
        mean, values, axes = (
            np.array(row[name].values) for name in ("mean", "values", "axes")
        )
        return Spectrum(row["n"].as_py(), mean, values, axes.reshape(len(mean), -1))

    partials = map(to_spectrum, spectra.sort_by("part").to_struct_array())
    merged = next(partials)
    for partial in partials:
        merged.merge(partial)
    return merged


def _compute_spectrum(vectors: DataFrame, n_partitions: int, width: int) -> Spectrum:
    """Compute the spectrum of vectors in up to `n_partitions` partitions by tree aggregation.

    Each task, and the driver, merges at most `FAN_IN` spectra.
    """

    def compute_partition_spectrum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for block in _iter_blocks(batches, width):
            spectrum.add_rows(block)
        if spectrum.n:
            yield _to_record_batch(spectrum)

    def merge_group(key: tuple, spectra: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(_merge_spectra(spectra))).append_column(
            "part", pa.array([key[0].as_py()])
        )

    spectra = vectors.mapInArrow(
        compute_partition_spectrum, SPECTRUM_SCHEMA
    ).withColumn("part", F.spark_partition_id())
    while n_partitions > FAN_IN:
        groups = spectra.withColumn("parent", div("part", FAN_IN)).groupBy("parent")
        spectra, n_partitions = groups.applyInArrow(
            merge_group, f"{SPECTRUM_SCHEMA}, part BIGINT"
        ), math.ceil(n_partitions / FAN_IN)
    return _merge_spectra(spectra.toArrow())


def _projected_covariance(
    vectors: DataFrame, mean: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of `(vector - mean) @ basis` in one pass."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((basis.shape[1] + 1,) * 2)
        for block in _iter_blocks(batches, len(mean)):
            projected = np.column_stack([np.ones(len(block)), (block - mean) @ basis])
            moments += projected.T @ projected
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "moment": moments.ravel()}
        )

    sums = (
        vectors.mapInArrow(accumulate_moments, "entry BIGINT, moment DOUBLE")
        .groupBy("entry")
        .sum("moment")
        .toArrow()
    )
    moments = sums.sort_by("entry")[1].to_numpy().reshape(basis.shape[1] + 1, -1)
    moments = moments / max(moments[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def fit_whitening(
    df: DataFrame,
    col: ColumnOrName = "embedding",
    n_components: int = DEFAULT_COMPONENTS,
) -> Whitening:
    """Fit up to `n_components` components to the valid vectors of `df`, which is scanned three times.

    Zero-variance directions cannot be whitened and are dropped, so an empty table or a single distinct vector
    yields no components. Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    require_positive(n_components=n_components)
    vectors = _select_valid_vectors(df, col)
    n, width = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.array_size("vector")), F.lit(0))
    ).first()
    if width > MAX_WIDTH:
        raise TableTooLargeError(f"a vector has more than {MAX_WIDTH:,} entries")
    if not width:
        return Whitening(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    n_partitions = math.ceil(n / MIN_TASK_ROWS)
    vectors = vectors.coalesce(n_partitions)
    spectrum = _compute_spectrum(vectors, n_partitions, width)
    basis = spectrum.axes[:, -(n_components + EXTRA_COMPONENTS) :]
    variances, eigenvectors = np.linalg.eigh(
        _projected_covariance(vectors, spectrum.mean, basis)
    )

    tolerance = width * np.finfo(float).eps
    noise_floor = (
        tolerance * variances[-1] + (tolerance * np.abs(spectrum.mean).max()) ** 2
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:n_components]
    components = (basis @ eigenvectors[:, top_indices]).T
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return Whitening(
        n,
        spectrum.mean,
        signs * components,
        variances[top_indices],
        float(spectrum.values.sum() / n),
    )


def with_whitened(
    df: DataFrame, whitening: Whitening, col: ColumnOrName = "embedding"
) -> DataFrame:
    """Add `whitened`, with one value per component, or null if the vector is invalid or exceeds the fitted width."""
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (whitening.mean, whitening.projection)
    )
    width = len(whitening.mean)

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        whitened = from_matrix(
            (_to_padded_matrix(vectors.drop_null(), width) - mean) @ projection
        )
        return whitened.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    return df.withColumn(
        "whitened",
        whiten(
            F.when(is_valid_vector(col) & (F.array_size(col) <= width), to_column(col))
        ),
    )


def identity_error(
    df: DataFrame, whitening: Whitening, col: ColumnOrName = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 without components.

    On the training data this is rounding error. On other data it measures drift from the training data.
    """
    if not len(whitening.variances):
        return 0.0
    vectors = _select_valid_vectors(df, col).filter(
        F.array_size("vector") <= len(whitening.mean)
    )
    if vectors.isEmpty():
        return 1.0
    covariance = _projected_covariance(vectors, whitening.mean, whitening.projection)
    return float(np.abs(covariance - np.eye(len(covariance))).max())
