"""Row indexes, running totals and ranks over groups of any size.

A plain window sorts an entire group in one task. This module splits the sort order into nested blocks instead.
Prefix sums are computed within each innermost block, and block offsets come from one aggregate row per block.
The input is scanned twice: once for the rows and once, with only the required columns, for the aggregates.
Nothing is collected to the driver, and results do not depend on partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pairsim.functions.columns import ColumnOrName, to_column, quote_column_names
from pairsim.functions.numbers import div
from pairsim.operators.selection import replicate_rows
from pairsim.session import get_shuffle_partitions

# An innermost block spans 1,024 sequence numbers. Even with sparse numbers, a block has at most 2^18 siblings.
BLOCK_BITS = 10
SIBLING_BITS = 18

HASH_BLOCKS_PER_TASK = 32
BANDS_PER_DOUBLING = 1024


@dataclass(frozen=True)
class BlockOrder:
    """A sort order defined by `blocks`, from coarsest to finest, and then by `keys`."""

    blocks: Sequence[ColumnOrName]
    keys: Sequence[ColumnOrName]


def sequence_order(sequence_col: str, after: Sequence[str] = ()) -> BlockOrder:
    """Order ascending by the coarse `after` columns, such as an epoch or file name, then by a unique integer."""
    outer, middle, inner = (
        F.shiftright(sequence_col, BLOCK_BITS + level * SIBLING_BITS)
        for level in (2, 1, 0)
    )
    return BlockOrder([F.struct(*after, outer), middle, inner], [sequence_col])


def position_order(position_col: str = "row_idx") -> BlockOrder:
    """Order ascending by an existing row index, to reindex after a filter. A dense index needs only one level."""
    return BlockOrder([F.shiftright(position_col, SIBLING_BITS)], [position_col])


def value_order(value_col: str, sequence_col: str) -> BlockOrder:
    """Order ascending by a finite, possibly heavily skewed value, breaking ties with a unique integer."""
    tie_order = sequence_order(sequence_col, after=[value_col])
    return BlockOrder([_value_band(value_col), *tie_order.blocks], tie_order.keys)


def distinct_value_order(value_col: str) -> BlockOrder:
    """Order ascending by a finite value that is unique within each group."""
    return BlockOrder([_value_band(value_col)], [value_col])


def hash_order(
    spark: SparkSession, hash_value: Column, tiebreakers: Sequence[str]
) -> BlockOrder:
    """Order ascending by a uniform 64-bit hash, using its leading bits to form evenly sized blocks."""
    return BlockOrder(
        [F.shiftright(hash_value, 64 - _hash_bits(spark))], [hash_value, *tiebreakers]
    )


def digest_order(
    spark: SparkSession, digest: Column, tiebreakers: Sequence[str]
) -> BlockOrder:
    """Order ascending by a hex digest, using its leading digits to form evenly sized blocks."""
    return BlockOrder(
        [F.substring(digest, 1, math.ceil(_hash_bits(spark) / 4))],
        [digest, *tiebreakers],
    )


def _hash_bits(spark: SparkSession) -> int:
    return math.ceil(math.log2(get_shuffle_partitions(spark) * HASH_BLOCKS_PER_TASK))


def _value_band(value_col: str) -> Column:
    """Map a value to a monotonically non-decreasing band number. The log scale handles any magnitude."""
    shifted_log2 = F.log2(F.abs(value_col)) + 1075
    band = F.signum(value_col).cast("int") * F.floor(shifted_log2 * BANDS_PER_DOUBLING)
    return F.coalesce(band, F.lit(0))


def _exclusive_prefix_sum(weight_col: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def _compute_block_offsets(
    df: DataFrame, weight_cols: list[str], group_cols: list[str], block_cols: list[str]
) -> DataFrame:
    """Return one row per innermost block, with each weight's sum over earlier blocks and the first weight's `_total`.

    A single aggregation computes block totals at every depth. Then, from the coarsest level down, each block's total
    is replaced by its offset: the parent's offset plus the totals of its preceding siblings.
    """
    depth = F.col("_depth")
    block_prefix = [
        F.when(depth > level, F.col(block)).alias(block)
        for level, block in enumerate(block_cols)
    ]
    grouped = replicate_rows(df, "_depth", range(1, len(block_cols) + 1)).groupBy(
        *group_cols, "_depth", *block_prefix
    )
    offsets = grouped.agg(*[F.sum(name).alias(name) for name in weight_cols])
    for level, block in enumerate(block_cols):
        # Isolate each deeper block in its own window partition until its level is processed.
        parent_window = Window.partitionBy(
            *group_cols,
            *block_cols[:level],
            F.when(depth > level + 1, F.struct(*block_cols)),
        )
        ordered_window, is_child = (
            parent_window.orderBy("_depth", block),
            depth == level + 1,
        )
        offset_exprs = {
            name: F.when(
                is_child, _exclusive_prefix_sum(name, ordered_window)
            ).otherwise(F.col(name))
            for name in weight_cols
        }
        total = (
            F.max("_total")
            if level
            else F.sum(F.when(depth == 1, F.col(weight_cols[0])))
        )
        offsets = offsets.withColumns(
            {**offset_exprs, "_total": total.over(parent_window)}
        ).filter(depth > level)
    return offsets.drop("_depth")


def with_running_totals(
    df: DataFrame,
    weights: Mapping[str, ColumnOrName],
    order: BlockOrder | str,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """For each `name: weight`, add the sum of an integer weight over the preceding rows of the `by` group.

    Passing a column name as `order` is shorthand for `sequence_order`. `total` names an output column for the
    first weight's sum over the whole group. An existing column that matches a `name` is replaced.
    """
    order = sequence_order(order) if isinstance(order, str) else order
    block_exprs = {f"_block_{level}": block for level, block in enumerate(order.blocks)}
    # Wrap the group columns in a struct so the join with the block offsets is null-safe.
    group_exprs = {"_group": F.struct(*by)} if by else {}
    weight_exprs = {f"_sum_{name}": weight for name, weight in weights.items()}
    keyed = df.withColumns(
        {
            name: to_column(value)
            for name, value in {**group_exprs, **block_exprs, **weight_exprs}.items()
        }
    )
    block_keys = [*group_exprs, *block_exprs]
    offsets = _compute_block_offsets(
        keyed, list(weight_exprs), list(group_exprs), list(block_exprs)
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*order.keys)
    local_sums = keyed.withColumns(
        {name: _exclusive_prefix_sum(name, block_window) for name in weight_exprs}
    )
    joined = local_sums.join(
        offsets.withColumnsRenamed({name: f"_start{name}" for name in weight_exprs}),
        block_keys,
        "left",
    )
    running_totals = [
        (F.col(f"_start{sum_col}") + F.col(sum_col)).alias(name)
        for name, sum_col in zip(weights, weight_exprs)
    ]
    passthrough_cols = quote_column_names(
        name for name in df.columns if name not in weights
    )
    return joined.select(
        *passthrough_cols,
        *running_totals,
        *([F.col("_total").alias(total)] if total else []),
    )


def with_row_index(
    df: DataFrame,
    order: BlockOrder | str,
    by: Sequence[str] = (),
    name: str = "row_idx",
    total: str | None = None,
) -> DataFrame:
    """Add a contiguous, zero-based row index within each `by` group."""
    return with_running_totals(df, {name: F.lit(1)}, order, by, total)


def with_trailing_sums(
    df: DataFrame,
    sums: Mapping[str, str],
    position_col: str,
    window_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each `name: column` in `sums`, add a rolling sum over `window_size` rows ending at the current row.

    `position_col` must be dense. Blocks of positions are summed independently, with the rows just before
    each block replicated into it.
    """
    block_size = max(2**BLOCK_BITS, window_size)
    source_block = div(position_col, block_size)
    last_block = div(F.col(position_col) + (window_size - 1), block_size)
    trailing_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(source_block, last_block)))
        .withColumns(
            {
                name: F.sum(value_col).over(trailing_window)
                for name, value_col in sums.items()
            }
        )
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def with_mean_ranks(
    df: DataFrame, ranks: Mapping[str, str], by: Sequence[str], row_key: str
) -> DataFrame:
    """For each `name: column` in `ranks`, add the one-based rank of a finite value. Ties get their mean rank.

    The aggregation and join are salted so that a very frequent value does not become a hot key.
    """
    salt = F.pmod(F.xxhash64(row_key), F.lit(get_shuffle_partitions(df.sparkSession)))
    ranked = salted = df.withColumns({"_group": F.struct(*by), "_salt": salt})
    for name, value_col in ranks.items():
        join_keys = ["_group", value_col, "_salt"]
        band_keys = ["_group", "_band"]
        value_counts = (
            salted.groupBy(*join_keys)
            .count()
            .withColumn("_band", _value_band(value_col))
        )
        bands = value_counts.groupBy(*band_keys).agg(F.sum("count").alias("_below"))
        bands = bands.withColumn(
            "_below",
            _exclusive_prefix_sum(
                "_below", Window.partitionBy("_group").orderBy("_band")
            ),
        )
        band_window = Window.partitionBy(*band_keys).orderBy(value_col)
        cumulative_count = F.col("_below") + F.sum("count").over(band_window)
        rank = (
            cumulative_count
            - (F.sum("count").over(band_window.rangeBetween(0, 0)) - 1) / 2
        )
        counts_with_offsets = value_counts.join(bands, band_keys)
        ranked = ranked.join(
            counts_with_offsets.select(*join_keys, rank.alias(name)), join_keys
        )
    return ranked.select(*quote_column_names(df.columns), *ranks)
