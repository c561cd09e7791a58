import sys
import unicodedata

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pairsim.arrays import create_local_dataframe
from pairsim.jobs.examples import store_examples
from pairsim.operators import tokenizers
from pairsim.operators.examples import (
    drop_columns,
    extract_targets,
    join_text,
    prepare_examples,
)
from pairsim.operators.tokenizers import PretrainedTokenizer, WholeWords, WordPieces
from pairsim.operators.vocabulary import JoinedWordPieces
from pairsim.plans import tokens, tokens_sql
from pairsim.sources.tables import read_table
from tests.odd_tables import TEXTS, TOKENS
from tests.support import (
    NAN,
    assert_same_rows,
    make_input_df,
    load,
    pair,
    collect_sorted_rows,
    run_sql,
    stage_figures,
)

TOKEN_IDS = {token: index for index, token in enumerate(TOKENS)}


def _make_pretrained_tokenizer(spark, token_ids: dict[str, int]) -> PretrainedTokenizer:
    hf_tokenizers = pytest.importorskip("tokenizers")
    tokenizer = hf_tokenizers.Tokenizer(
        hf_tokenizers.models.WordPiece(token_ids, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = hf_tokenizers.pre_tokenizers.BertPreTokenizer()
    tokenizer.add_special_tokens(TOKENS[:4])
    tokenizer.enable_truncation(5)
    return PretrainedTokenizer(spark, tokenizer.to_str())


def test_prepare_examples_adds_special_tokens_truncates_and_pads(spark):
    rows = [
        pair(0, "train", "the cat", "dogs", 1.5),
        pair(1, "train", "고양이가", "zebra", NAN),
        pair(2, "dev", "the cat sat the cat sat the", "dog ran", 0.0),
        pair(3, "predict", "cat[SEP][PAD]", "ran", 4.0),
        pair(4, "test", "", "", None),
    ]
    examples = prepare_examples(
        make_input_df(spark, "sentence_pairs", rows),
        WordPieces(spark, TOKEN_IDS),
        max_length=8,
    )
    assert "id" not in examples.columns
    assert collect_sorted_rows(
        examples, "pair_no", "input_ids", "attention_mask", "truncated", "targets"
    ) == [
        (0, [0, 4, 5, 2, 6, 9, 2, 1], [1, 1, 1, 1, 1, 1, 1, 0], False, [1.5]),
        (1, [0, 10, 11, 2, 3, 2, 1, 1], [1, 1, 1, 1, 1, 1, 0, 0], False, None),
        (2, [0, 4, 5, 7, 4, 5, 7, 2], [1, 1, 1, 1, 1, 1, 1, 1], True, [0.0]),
        (3, [0, 5, 2, 1, 2, 8, 2, 1], [1, 1, 1, 1, 1, 1, 1, 0], False, None),
        (4, [0, 2, 2, 1, 1, 1, 1, 1], [1, 1, 1, 0, 0, 0, 0, 0], False, None),
    ]


@pytest.mark.parametrize("supplied", [False, True])
def test_wordpieces_match_huggingface_tokenizer(spark, small_dir, supplied):
    token_ids = (
        {row["token"]: row["token_id"] for row in load(small_dir, "wordpieces")}
        if supplied
        else TOKEN_IDS
    )
    texts = [*TEXTS, *(row["sentence_2"] for row in load(small_dir, "sentence_pairs"))]
    encoded_cols = [
        tokenizer.encode("text")
        for tokenizer in (
            WordPieces(spark, token_ids),
            _make_pretrained_tokenizer(spark, token_ids),
        )
    ]
    actual, expected = (
        spark.createDataFrame([(text,) for text in texts], "text STRING")
        .select(encoded_cols)
        .toArrow()
        .columns
    )
    assert actual.to_pylist() == expected.to_pylist()


def test_whole_words_are_ranked_by_count_then_by_word(spark):
    pairs = make_input_df(
        spark,
        "sentence_pairs",
        [pair(0, "train", "b a[SEP]c", None), pair(1, "train", 'c "\\', "B")],
    )
    tokenizer = WholeWords.fit(pairs, size=3)
    assert spark.range(1).select(tokenizer.encode(F.lit('c "\\ B[SEP]a'))).first()[
        0
    ] == [4, 5, 6, 2, 3]


def test_rejects_invalid_vocabularies(spark, tiny_dir, monkeypatch):
    with pytest.raises(ValueError, match="special tokens"):
        WordPieces(spark, {"[CLS]": 0})
    monkeypatch.setattr(tokenizers, "MAX_VOCABULARY", 100)
    with pytest.raises(ValueError, match="more than 100"):
        WordPieces.from_table(read_table(spark, tiny_dir, "wordpieces"))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("tokenize_pairs", "small_dir"),
        ("prepare_examples", "odd_dir"),
        ("truncation_report", "odd_dir"),
        ("unknown_words", "odd_dir"),
    ],
)
def test_results_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, request, monkeypatch, name, tables
):
    monkeypatch.setattr(tokenizers, "MAX_VOCABULARY", 10)
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(getattr(tokens_sql, name.upper()), data_dir)
    assert_same_rows(getattr(tokens, name)(spark, data_dir).toArrow(), expected)


def test_broadcast_and_join_tokenizers_match_on_punctuation_symbols_and_spaces(spark):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code_point))[0] in "PSZ"
    ]
    texts = create_local_dataframe(
        spark,
        [(ord(char), f"cat{char}dog") for char in chars],
        "pair_no BIGINT, text STRING",
    )
    join_tokenizer = JoinedWordPieces(
        create_local_dataframe(
            spark, TOKEN_IDS.items(), "token STRING, token_id BIGINT"
        )
    )
    broadcast_ids, join_ids = (
        dict(
            collect_sorted_rows(
                tokenizer.with_tokens(texts, {"ids": "text"}), "pair_no", "ids"
            )
        )
        for tokenizer in (WordPieces(spark, TOKEN_IDS), join_tokenizer)
    )
    assert broadcast_ids == join_ids
    assert (
        join_ids[0x2E53]
        == join_ids[0x61D]
        == [TOKEN_IDS["cat"], TOKEN_IDS["[UNK]"], TOKEN_IDS["dog"]]
    )


def test_missing_columns_and_null_text_raise_errors(spark):
    pairs = make_input_df(spark, "sentence_pairs", [pair(0, "train", "a", None)])
    with pytest.raises(ValueError, match="missing columns"):
        drop_columns(pairs, ["id", "absent"])
    with pytest.raises(PySparkException, match="null sentence_2"):
        join_text(pairs).collect()


def test_extract_targets_combines_columns_into_array(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, None)], "label DOUBLE, binary DOUBLE")
    assert collect_sorted_rows(extract_targets(df, ["binary", "label"]), "targets") == [
        (None,),
        ([2.0, 1.0],),
    ]


def test_store_examples_allows_missing_labels_and_quarantines_null_sentences(
    spark, out_dir
):
    rows = [pair(5, "dev", "cat", None, 1.0), pair(7, "dev", "cat", "dog", 1.0)]
    pairs = make_input_df(spark, "sentence_pairs", rows)
    tokenizer = WordPieces(spark, TOKEN_IDS)
    store_examples(pairs.drop("label"), tokenizer, out_dir)
    stored_df = spark.read.parquet(f"{out_dir}/examples/split=dev")
    assert collect_sorted_rows(stored_df, "pair_no", "row_idx", "targets") == [
        (7, 0, None)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine"), "pair_no"
    ) == [(5,)]
    with pytest.raises(ValueError, match="'id'"):
        store_examples(pairs.drop("id"), tokenizer, out_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_token_length_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lengths = tokens.tokenize_pairs(spark, data_dir).join(
        read_table(spark, data_dir, "sentence_pairs"), "pair_no"
    )
    lengths = (
        lengths.selectExpr("split", "n_tokens + 2 AS length")
        .toPandas()
        .groupby("split")
        .length
    )
    rows = tokens.token_length_quantiles(spark, data_dir).collect()
    assert len(rows) == 16
    for row in rows:
        values = lengths.get_group(row.split).to_numpy()
        assert (row.n, row.longest) == (
            len(values),
            values.max(),
        ) and row.n_tokens in values
        assert 100 * np.mean(values <= row.n_tokens) >= row.pct - 0.5
        assert 100 * np.mean(values < row.n_tokens) <= row.pct + 0.5


def test_store_examples_task_memory_does_not_scale_with_padding(spark, out_dir):
    pairs = make_input_df(
        spark,
        "sentence_pairs",
        [pair(i, ["dev", "train"][i % 2], "cat", "dog") for i in range(1000)],
    )
    memory_usage = []
    for max_length in (8, 16_000):
        with stage_figures(spark) as metrics:
            store_examples(pairs, WordPieces(spark, TOKEN_IDS), out_dir, max_length)
        memory_usage.append(metrics["memory"])
    assert 0 < memory_usage[1] < memory_usage[0] + 2**26
