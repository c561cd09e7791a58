import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from pairsim.llm.byte_pairs import BytePairEncoder, with_token_count
from pairsim.llm.merges import MAX_WORD_BYTES, MergeTable
from pairsim.llm.queries import BYTE_PAIR_FILE, token_counts
from pairsim.llm.words import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_prose,
    load_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0\x1c\x85'stmdlrve1²!é中😀", "'ll", "'re", "  ", " the", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_PAIR_FILE)))


@pytest.fixture(scope="module")
def merges(library):
    return MergeTable(library)


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_ids_and_counts_match_reference_tokenizer(encoder, library, texts):
    assert encoder.count(pa.array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]
    plain_texts = [text.replace("<|endoftext|>", "") for text in texts]
    assert encoder.encode(pa.array(plain_texts)).to_pylist() == [
        library.encode(text).ids for text in plain_texts
    ]


@settings(max_examples=200, deadline=None)
@given(words=st.lists(st.text("aaabnestr=é", max_size=2 * MAX_WORD_BYTES), max_size=20))
def test_batch_merge_matches_per_word_merge(merges, words):
    batch = pa.array(words, pa.large_string())
    assert merges.encode(batch) == merges.merge_each(batch)


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "Ġ", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    encoder = BytePairEncoder(tmp_path / "tokenizer.json")
    assert set(encoder.whole_tokens.to_pylist()) == {"a", "b", "c", " ", "ab", "bc"}
    original_encode = encoder._merges.encode
    merged_words = []
    encoder._merges.encode = lambda words: merged_words.extend(
        words.to_pylist()
    ) or original_encode(words)
    assert encoder.count(pa.array(["abc", "ab", "bc"])).to_pylist() == [2, 1, 1]
    assert merged_words == ["abc"]
    assert encoder.encode(pa.array(["axbc"])).to_pylist() == [
        tokenizer.encode("axbc").ids
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_count_handles_edge_case_rows(spark, encoder, library):
    rows = [
        (None, "né"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, make_prose(350_000, 1)),
        (5, "ab" * 200_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_bytes", "n_tokens")
    result_df = with_token_count(docs_df, encoder)
    assert result_df.columns == docs_df.columns
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert with_token_count(documents(spark, {}), encoder).collect() == []

    # This text is deliberately invalid UTF-8.
    invalid_utf8_df = with_token_count(
        spark.sql("SELECT CAST(X'61FF' AS STRING) AS text"), encoder
    )
    assert collect_sorted_rows(invalid_utf8_df, "n_tokens") == [
        (len(library.encode("a�")),)
    ]


def test_token_counts_report_covers_every_document(spark, small_dir, library):
    texts = load_document_texts(small_dir)
    counts = dict(zip(texts, map(len, library.encode_batch(list(texts.values())))))
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in sorted(counts.items())
    ]
    assert collect_sorted_rows(token_counts(spark, small_dir)) == expected
