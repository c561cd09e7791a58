from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairsim.llm.byte_pairs import BytePairEncoder
from pairsim.llm.packing import Layout, pack_best_fit, pack_documents
from pairsim.llm.queries import BYTE_PAIR_FILE, packed_sequences
from pairsim.llm.words import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_prose,
    load_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_FILE))


def segments(rows, layout: Layout) -> list[tuple]:
    """Validate each packed row's position IDs and padding, and return all (doc_id, piece_no, ids) segments."""
    result = []
    for row in rows:
        ids, positions = layout.to_matrix([row.input_ids, row.position_ids]).tolist()
        assert (
            row.cu_seqlens[0] == 0
            and row.cu_seqlens[-1] == row.n_tokens <= layout.length
        )
        assert set(ids[row.n_tokens :]) <= {layout.end_id} and not any(
            positions[row.n_tokens :]
        )
        for doc_id, piece_no, (start, stop) in zip(
            row.doc_ids, row.piece_nos, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[start:stop] == list(range(stop - start))
            result.append((doc_id, piece_no, ids[start:stop]))
    return result


def unpack_documents(rows, layout: Layout, encoder: BytePairEncoder) -> dict[int, str]:
    tokens_by_doc = defaultdict(list)
    for doc_id, piece_no, ids in sorted(
        segments(rows, layout), key=lambda segment: segment[1]
    ):
        assert len(tokens_by_doc[doc_id]) == piece_no * layout.length
        tokens_by_doc[doc_id] += ids
    assert all(
        ids.index(layout.end_id) == len(ids) - 1 for ids in tokens_by_doc.values()
    )
    return {doc_id: encoder.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()}


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity)), st.just(capacity)
        )
    )
)
def test_best_fit_selects_tightest_bin(case):
    (lengths, capacity), free_space = case, []
    for length, bin_no in zip(lengths, pack_best_fit(lengths, capacity), strict=True):
        candidates = [free for free in free_space if free >= length]
        if candidates:
            assert free_space[bin_no] == min(candidates)
        else:
            assert bin_no == len(free_space)
            free_space.append(capacity)
        free_space[bin_no] -= length


def test_packing_matches_best_fit_decreasing_on_reference_token_ids(spark, encoder):
    texts = {doc_id: make_prose(doc_id * 7 % 53, doc_id) for doc_id in range(150)}
    layout = Layout.of(encoder, 64)
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(BYTE_PAIR_FILE))
    )
    pieces = []
    for doc_id, text in texts.items():
        ids = [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            layout.end_id,
        ]
        pieces += [
            (doc_id, start // 64, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    # Break ties in free space by choosing the most recently updated sequence.
    sequences, free_space, last_updated = [], [], []
    for step, piece in enumerate(sorted(pieces, key=lambda piece: -len(piece[2]))):
        candidates = [
            (free, -last_updated[bin_no], bin_no)
            for bin_no, free in enumerate(free_space)
            if free >= len(piece[2])
        ]
        bin_no = min(candidates)[2] if candidates else len(free_space)
        if not candidates:
            sequences, free_space, last_updated = (
                [*sequences, []],
                [*free_space, 64],
                [*last_updated, step],
            )
        sequences[bin_no].append(piece)
        free_space[bin_no], last_updated[bin_no] = (
            free_space[bin_no] - len(piece[2]),
            step,
        )

    rows = (
        pack_documents(documents(spark, texts), encoder, layout)
        .orderBy("sequence_no")
        .collect()
    )
    assert [segments([row], layout) for row in rows] == sequences


def test_packs_small_input_into_expected_sequences(spark, encoder):
    docs = documents(
        spark,
        {
            doc_id: " a" * (length - 1)
            for doc_id, length in enumerate([2, 11, 6, 5, 3, 8])
        },
    )
    packed_df = pack_documents(docs, encoder, Layout.of(encoder, 8))
    assert collect_sorted_rows(
        packed_df, "sequence_no", "doc_ids", "piece_nos", "cu_seqlens"
    ) == [
        (0, [1], [0], [0, 8]),
        (1, [5], [0], [0, 8]),
        (2, [2, 0], [0, 0], [0, 6, 8]),
        (3, [3, 1], [0, 1], [0, 5, 8]),
        (4, [4], [0], [0, 3]),
    ]


def test_written_sequences_round_trip_with_low_padding(
    spark, encoder, small_dir, out_dir
):
    layout = Layout.of(encoder)
    packed_sequences(spark, small_dir, out_dir)
    rows = spark.read.parquet(f"{out_dir}/sequences").collect()
    assert unpack_documents(rows, layout, encoder) == load_document_texts(small_dir)
    assert sum(row.n_tokens for row in rows) > 0.99 * len(rows) * layout.length


def test_edge_case_rows_round_trip_across_shards_regardless_of_partitioning(
    spark, encoder
):
    texts = {
        1: None,
        2: "",
        None: "no id",
        3: make_prose(60_000, 3),
        4: "a<|endoftext|>😀\x00 ",
        5: " " * 5000,
    }
    docs = with_conflicting_columns(documents(spark, texts), "shard", "ids", "piece_no")
    layout = Layout.of(encoder, 64)
    packed_df = pack_documents(docs, encoder, layout, shard_bytes=50_000)
    assert unpack_documents(packed_df.collect(), layout, encoder) == {**texts, 1: ""}
    assert collect_sorted_rows(
        pack_documents(docs.repartition(3), encoder, layout, shard_bytes=50_000)
    ) == collect_sorted_rows(packed_df)


def test_packs_heavily_duplicated_row_in_bounded_batches(spark, encoder, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    layout = Layout.of(encoder, 8)
    rows = pack_documents(
        documents(spark, [(1, " a")] * 1000), encoder, layout, shard_bytes=500
    ).collect()
    assert len(segments(rows, layout)) == 1000
    assert len({(row.shard, row.sequence_no) for row in rows}) == len(rows)


def test_handles_empty_input(spark, encoder):
    assert (
        pack_documents(documents(spark, {}), encoder, Layout.of(encoder)).count() == 0
    )
