"""Select a broadcast or join-based subword tokenizer depending on the size of the vocabulary table."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.functions.columns import ColumnOrName
from pairsim.guards import TableTooLargeError
from pairsim.operators.lookup import lookup_join
from pairsim.operators.tokenizers import (
    CONTINUATION,
    MAX_UNIT_LENGTH,
    SPECIAL_TOKENS,
    SpecialIds,
    SubwordTokenizer,
    WordPieces,
    unit_pattern,
)
from pairsim.sources.scratch import materialize

# Scan left to right, taking the first match that starts where the previous one ended.
# Matches are sorted by start offset, then longest first.
_GREEDY_MATCH_SQL = """
    aggregate(
        matches,
        named_struct('at', 0, 'ids', CAST(array() AS ARRAY<BIGINT>)),
        (cut, m) -> if(m.start = cut.at, named_struct('at', m.stop, 'ids', array_append(cut.ids, m.id)), cut),
        cut -> if(cut.at = length(unit), cut.ids, null)
    )"""


def build_subword_tokenizer(wordpieces: DataFrame) -> SubwordTokenizer:
    """Return `WordPieces` if the vocabulary is small enough to broadcast, otherwise `JoinedWordPieces`."""
    try:
        return WordPieces.from_table(wordpieces)
    except TableTooLargeError:
        return JoinedWordPieces(wordpieces)


class JoinedWordPieces:
    """Join-based equivalent of `WordPieces` for vocabularies of any size. Rows must have a unique `row_key`.

    Each distinct unit is tokenized once by joining its substrings with the vocabulary, and the result is joined
    back to every occurrence.
    """

    def __init__(self, wordpieces: DataFrame, row_key: str = "pair_no"):
        self.table = wordpieces.select("token", "token_id")
        self.row_key = row_key
        self.special = SpecialIds.find(
            dict(self.table.filter(F.col("token").isin(*SPECIAL_TOKENS)).collect())
        )

    def with_tokens(
        self, df: DataFrame, texts: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        return self._attach(
            df,
            texts,
            lambda unit: F.coalesce(unit["ids"], F.array(F.lit(self.special.unk))),
        )

    def with_unknown_units(
        self, df: DataFrame, texts: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        return self._attach(
            df,
            texts,
            lambda unit: F.array_repeat(
                unit["unit"], F.isnull(unit["ids"]).cast("int")
            ),
        )

    def _cut(self, units: DataFrame) -> DataFrame:
        """Return the subword ids of each distinct unit, or null if it cannot be fully matched.

        Units that are too long or have no matching piece in the vocabulary are omitted.
        """
        unique_units = materialize(
            units.select("unit").filter(F.length("unit") <= MAX_UNIT_LENGTH).distinct(),
            "units",
        )
        piece_expr = f"if(start > 0, '{CONTINUATION}', '') || substr(unit, start + 1, stop - start) AS piece"
        substrings = (
            unique_units.selectExpr(
                "unit", "explode(sequence(0, length(unit) - 1)) AS start"
            )
            .selectExpr("*", "explode(sequence(start + 1, length(unit))) AS stop")
            .selectExpr("*", piece_expr)
        )
        return (
            lookup_join(substrings, self.table, {"id": "piece"}, "unit", "inner")
            .groupBy("unit")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, -stop, stop, id))) AS matches"
                )
            )
            .selectExpr("unit", _GREEDY_MATCH_SQL)
        )

    def _attach(
        self,
        df: DataFrame,
        texts: Mapping[str, ColumnOrName],
        map_unit: Callable[[Column], Column],
    ) -> DataFrame:
        """Add an array column for each text by flat-mapping `map_unit` over its units, preserving their order."""
        result = df
        for name, text in texts.items():
            unit_array = F.regexp_extract_all(text, F.lit(unit_pattern()), 0)
            units = df.select(
                self.row_key, F.posexplode(unit_array).alias("position", "unit")
            )
            sorted_units = F.sort_array(
                F.collect_list(F.struct("position", "unit", "ids"))
            )
            items_per_row = (
                lookup_join(units, self._cut(units), {"ids": "unit"}, self.row_key)
                .groupBy(self.row_key)
                .agg(F.flatten(F.transform(sorted_units, map_unit)).alias("_items"))
            )
            value = F.when(F.isnotnull(text), F.coalesce("_items", F.array()))
            result = (
                result.join(items_per_row, self.row_key, "left")
                .withColumn(name, value)
                .drop("_items")
            )
        return result
