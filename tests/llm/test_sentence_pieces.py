import random
from itertools import cycle, islice, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from pairsim.arrays import create_local_dataframe
from pairsim.llm.piece_lattice import PieceLattice
from pairsim.llm.queries import SENTENCE_PIECE_FILE, sentence_piece_ids
from pairsim.llm.sentence_pieces import (
    load_piece_model,
    with_decoded_text,
    with_piece_ids,
)
from pairsim.llm.texts import to_code_points
from pairsim.llm.words import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_prose,
    load_document_texts,
    with_conflicting_columns,
    words,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\tae1.=é中😀", " " * 7, "tion", "the", "=" * 9, "<s>", "<0x41>"]
)
CHARACTERS = st.characters(codec="utf-8", exclude_characters="▁")
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | CHARACTERS, max_size=60).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCE_PIECE_FILE))
    )


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_bpe_model_matches_sentencepiece_and_round_trips(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == texts


def test_incremental_encoding_of_long_runs_matches_sentencepiece(model, library):
    texts = ["".join(words(3000, 1)), "a" * 5001, " " * 1237, "=-" * 999]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_matches_sentencepiece(tmp_path):
    rng, model_proto = random.Random(1), ModelProto()
    model_proto.trainer_spec.bos_id = model_proto.trainer_spec.eos_id = -1
    model_proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for size in range(1, 6):
        for letters in product("ab▁", repeat=size):
            if size == 1 or rng.random() < 0.3:
                model_proto.pieces.add(
                    piece="".join(letters), score=-rng.randrange(8, 64) / 8
                )
    path = tmp_path / "unigram.model"
    path.write_bytes(model_proto.SerializeToString())
    model = load_piece_model(path)
    library = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("ab x", [20, 20, 5, 2], k=rng.randrange(400)))
        for _ in range(200)
    ]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == library.decode(ids.to_pylist())


def run_instrumented_search(
    scores: dict[str, float], text: str
) -> tuple[list[str], int, int]:
    """Return the pieces, the maximum lookahead at emission (in characters) and the peak window size (in boundaries)."""
    lattice = PieceLattice(scores, merges=False)
    steps = []
    pieces_by_end = {}
    lookaheads = []
    original_extend = lattice._extend

    def spy_extend(window, boundary, longest_pieces):
        steps.append((boundary, len(window.pieces)))
        original_extend(window, boundary, longest_pieces)

    lattice._extend = spy_extend
    for (end_pos,), (piece,) in lattice.search(*to_code_points(pa.array([text]))):
        pieces_by_end[end_pos] = lattice.pieces[piece]
        lookaheads.append(steps[-1][0] - 1 - end_pos)
    return (
        [pieces_by_end[pos] for pos in sorted(pieces_by_end)],
        max(lookaheads),
        max(window_size for _, window_size in steps),
    )


def test_search_emits_pieces_with_bounded_lookahead_and_window():
    max_piece_length = 2
    pieces, lookahead, window_size = run_instrumented_search(
        {"a": -3.0, "b": -3.0, "ab": -1.0, "c": -1.0}, "abc" * 2000
    )
    assert pieces == ["ab", "c"] * 2000
    assert lookahead <= 3 * max_piece_length and window_size <= 3 * max_piece_length


@pytest.mark.parametrize(
    ("ending", "expected"), [("", ["ab"] * 500), ("a", ["a", *["ba"] * 500])]
)
def test_search_defers_output_while_segmentation_is_ambiguous(ending, expected):
    pieces, lookahead, _ = run_instrumented_search(
        {"a": -3.0, "b": -3.0, "ab": -1.0, "ba": -1.0}, "ab" * 500 + ending
    )
    assert pieces == expected and lookahead >= 998


@settings(max_examples=200, deadline=None)
@given(
    scores=st.dictionaries(
        st.text("abc", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    text=st.text("abcx", min_size=1, max_size=200),
    merges=st.booleans(),
)
def test_scalar_search_matches_vectorized_search(scores, text, merges):
    lattice = PieceLattice(scores, merges)
    segment = to_code_points(pa.array([text]))
    vectorized_pieces = sorted(
        (end_pos, piece) for (end_pos,), (piece,) in lattice.search(*segment)
    )
    assert [*lattice.search_alone(lattice._longest_pieces(*segment).tolist())] == [
        piece for _, piece in vectorized_pieces
    ]


def test_scalar_search_streams_pieces_from_unbounded_input():
    lattice = PieceLattice({"a": -3.0, "b": -3.0, "ab": -1.0, "c": -1.0}, merges=False)
    piece_stream = lattice.search_alone(
        cycle(map(lattice.pieces.index, ["a", "ab", "c"]))
    )
    assert [lattice.pieces[piece] for piece in islice(piece_stream, 1000)] == [
        "ab",
        "c",
    ] * 500


def test_encodes_batch_with_skewed_run_lengths(model, library):
    texts = [
        "".join(words(60 + seed, seed)) + " and " + "a" * (300 + seed)
        for seed in range(30)
    ] + ["x" * 200_001]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_handles_edge_case_rows(spark, model, library):
    rows = [
        (None, " né "),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, make_prose(350_000, 1)),
        (5, "a▁b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "n_tokens", "round_trip"
    )
    encoded_df = with_piece_ids(docs, model)
    assert encoded_df.columns == docs.columns
    expected_ids = library.encode([text or "" for _, text in rows])
    actual = encoded_df.select("doc_id", "n_tokens", "round_trip", "ids").collect()
    assert actual == [
        (doc_id, len(ids), doc_id != 5, ids)
        for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    assert with_piece_ids(documents(spark, {}), model).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([*hello_ids, lead_byte_id], "hello�"),
    ]
    cases += [([*hello_ids, None, -1, 10**6], "hello" + " ⁇ " * 3)]
    encoded_df = with_conflicting_columns(
        create_local_dataframe(spark, [(ids,) for ids, _ in cases], "ids ARRAY<INT>"),
        "text",
    )
    assert [row.text for row in with_decoded_text(encoded_df, model).collect()] == [
        text for _, text in cases
    ]


def test_report_encodes_every_document(spark, small_dir, library):
    texts = load_document_texts(small_dir)
    rows = sentence_piece_ids(spark, small_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == dict(
        zip(texts, library.encode(list(texts.values())))
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
