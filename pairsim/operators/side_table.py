"""Join wide rows to a derived table, broadcasting the table to avoid a shuffle when it is small enough."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from pairsim.functions.columns import quote_column_names, unique_column_name
from pairsim.operators.lookup import SALTS_PER_TASK, detect_hot_keys
from pairsim.operators.sieve import BloomFilter
from pairsim.session import get_shuffle_partitions
from pairsim.sources.scratch import materialize

MAX_BROADCAST_BYTES_KEY = "spark.pairsim.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 2**20


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size as an eight-byte slot per value plus any variable-length or nested content."""
    if isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        content_bytes = F.aggregate(
            value,
            zero,
            lambda total, item: total
            + _estimate_size_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_size_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        content_bytes = key_bytes + _estimate_size_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return 8 + F.coalesce(content_bytes, F.lit(0))


class MaterializedTable:
    """A table materialized once to scratch storage, with its row count and size observed during the write."""

    def __init__(self, df: DataFrame, purpose: str):
        observation = Observation()
        row_bytes = _estimate_size_bytes(
            F.struct(*quote_column_names(df.columns)), df.schema
        )
        self.rows = materialize(
            df.observe(
                observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
            ),
            purpose,
        )
        self.n_rows = observation.get["rows"]
        self.n_bytes = observation.get["bytes"] or 0

    @property
    def is_small(self) -> bool:
        """Whether the table fits within `spark.pairsim.maxBroadcastBytes`."""
        return self.n_bytes <= int(
            self.rows.sparkSession.conf.get(
                MAX_BROADCAST_BYTES_KEY, str(MAX_BROADCAST_BYTES)
            )
        )

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Perform `df.join(table, on, how)` for inner, left, semi and anti joins.

        A small table is broadcast and a larger one is shuffled, with identical results. If `df` may have hot keys,
        pass columns that distinguish their rows as `spread_by`; these are hashed to salt the join.
        """
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(on), how)
        join_key = F.struct(*quote_column_names(on))
        hot_key_hashes = detect_hot_keys(df, [join_key]) if spread_by else []
        if not hot_key_hashes:
            return df.join(self.rows, list(on), how)
        salt_col = unique_column_name("salt", df, self.rows)
        n_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        is_hot = F.xxhash64(join_key).isin(hot_key_hashes)
        salted = df.withColumn(
            salt_col,
            F.when(
                is_hot, F.pmod(F.hash(*quote_column_names(spread_by)), F.lit(n_salts))
            ).otherwise(0),
        )
        replicated = self.rows.withColumn(
            salt_col,
            F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
        )
        return salted.join(replicated, [*on, salt_col], how).drop(salt_col)

    def join_sparsely(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like `join_to`, for wide rows with a low match rate. Very few unmatched rows are shuffled.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead. A left or anti join
        then scans `df` twice: once for candidate matches and once for rows that bypass the shuffle.
        """
        if self.is_small:
            return self.join_to(df, on, how)
        table_keys = self.rows.select(F.struct(*quote_column_names(on)).alias("key"))
        join_key = F.struct(*quote_column_names(on)).try_cast(
            table_keys.schema["key"].dataType
        )
        might_match_col = unique_column_name("passes", df)
        first_key = F.col(quote_column_names(on)[0])
        flagged = BloomFilter(table_keys, "key", self.n_rows).mark(
            df, join_key, might_match_col
        )
        # Make the join key depend on the Bloom filter result, or Spark pushes a semi or anti join below the filter.
        candidates = (
            flagged.filter(F.col(might_match_col))
            .withColumn(on[0], F.when(F.col(might_match_col), first_key))
            .drop(might_match_col)
        )
        joined = self.join_to(candidates, on, how, spread_by)
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(
            flagged.filter(~F.col(might_match_col)).drop(might_match_col),
            allowMissingColumns=True,
        )
