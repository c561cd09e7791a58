import math
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from pairsim.functions.features import TEXT_FEATURES, VECTOR_FEATURES, overlap_score
from pairsim.functions.numbers import div, format_plain_decimal, round_score
from pairsim.functions.text import words
from pairsim.operators.pairs import pair_features
from pairsim.operators.pooling import mean_pool, mean_pool_rows
from tests.support import collect_sorted_rows, split_words


def _round_scores(spark, values, digits=1) -> list[float]:
    scores_df = spark.createDataFrame(
        pa.table({"score": pa.array(values, pa.float64())})
    )
    return scores_df.select(round_score("score", digits)).toArrow()[0].to_pylist()


def test_scores_round_as_32_bit_floats_with_ties_to_even(spark):
    rounded = _round_scores(spark, [0.25, 0.75, 0.35, 2.45, 5.26, None, -0.04])
    assert rounded == [0.2, 0.8, 0.3, 2.5, 5.3, None, 0.0]
    assert math.copysign(1, rounded[-1]) == 1


@pytest.mark.parametrize("digits", [0, 1, 3])
def test_rounding_matches_python_at_and_near_ties(spark, digits):
    ties = (np.arange(-4000, 12000) / 2000).astype(np.float32)
    values = np.concatenate(
        [ties, np.nextafter(ties, -np.inf), np.nextafter(ties, np.inf), [3e38]]
    ).astype(np.float32)
    assert _round_scores(spark, values.tolist(), digits) == [
        round(value, digits) for value in values.tolist()
    ]


def test_plain_decimal_format_round_trips_exactly(spark):
    values = [0.0, -2.5, 1e-4, -1.25e-7, 5e-324, 1e7, -12345678.9, 1.7e308, 0.1 + 0.2]
    texts = (
        spark.createDataFrame(pa.table({"value": values}))
        .select(format_plain_decimal("value"))
        .toArrow()[0]
        .to_pylist()
    )
    assert [float(text) for text in texts] == values
    assert all(re.fullmatch(r"-?\d+\.\d+", text) for text in texts)


def test_integer_division_is_exact_beyond_double_precision(spark):
    assert (
        spark.range(2**62 + 15, 2**62 + 16).select(div("id", 3)).first()[0]
        == (2**62 + 15) // 3
    )


def test_words_split_exactly_on_unicode_whitespace(spark):
    text = "x".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    assert spark.createDataFrame([(text,)], "text STRING").select(
        words("text")
    ).first()[0] == split_words(text)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("a b b", "b c", (1 / 3, 0.0, 3 / 5, 1 / 3, 5 / 3)),
        ("고양이가", "고양이는", (0.0, 1 / 3, 1.0, 1.0, 0.0)),
        (
            "\N{CAT}\N{DOG}\n\N{CAT}",
            "\N{DOG}\n\N{CAT}",
            (1 / 3, 1 / 2, 3 / 4, 0.0, 5 / 3),
        ),
        ("", "", (0.0, 0.0, 0.0, 0.0, 0.0)),
    ],
)
def test_text_features_are_symmetric_and_count_code_points(
    spark, first, second, expected
):
    pairs_df = spark.createDataFrame(
        [(first, second), (second, first)], "sentence_1 STRING, sentence_2 STRING"
    )
    assert (
        collect_sorted_rows(
            pair_features(pairs_df, TEXT_FEATURES).select(
                *TEXT_FEATURES, overlap_score()
            )
        )
        == [expected] * 2
    )


def test_vector_features(spark):
    rows = [([3.0, 4.0], [0.0, 10.0]), ([0.0, 0.0], [0.0, 0.0])]
    pairs_df = spark.createDataFrame(
        rows, "vector_1 ARRAY<FLOAT>, vector_2 ARRAY<FLOAT>"
    )
    assert collect_sorted_rows(
        pair_features(pairs_df, VECTOR_FEATURES), *VECTOR_FEATURES
    ) == [(None, None), (0.8, 0.5)]


def test_mean_pooling_ignores_padding_at_any_position(spark):
    vectors = [[1.0, 2.0], [9.0, 9.0], [3.0, 6.0]]
    states_df = spark.createDataFrame(
        [(vectors, [1, 0, 1]), (vectors, [0, 0, 0])], ["hidden", "attention_mask"]
    )
    assert collect_sorted_rows(mean_pool(states_df)) == [(0, None), (2, [2.0, 4.0])]
    tokens_df = states_df.selectExpr(
        "attention_mask AS text",
        "inline(arrays_zip(hidden, attention_mask)) AS (vector, mask)",
    )
    assert collect_sorted_rows(
        mean_pool_rows(tokens_df, by=["text"]).drop("text")
    ) == collect_sorted_rows(mean_pool(states_df))
