import random

import pytest

from pairsim.arrays import create_local_dataframe
from pairsim.llm.decontamination import (
    _BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from pairsim.llm.queries import contamination_report
from pairsim.llm.queries_sql import CONTAMINATION_REPORT
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, count_shuffled_rows

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id BIGINT, text STRING")


def found(spark, texts, items, **kwargs) -> dict:
    rows = find_contamination(
        documents(spark, texts), benchmark(spark, items), **kwargs
    ).collect()
    assert all(
        row.n_hit == sum(end - start for start, end in row.spans) for row in rows
    )
    return {
        row.doc_id: (
            row.n_words,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in rows
    }


def test_matches_ten_word_overlap_but_not_nine(spark):
    texts = {
        1: "So: TWO, three four_five six seven\neight nine ten eleven! End",
        2: "two three four five six seven eight nine ten",
        3: "x Éa b, éa B y",
        4: "éa",
    }
    assert found(spark, texts, [(7, BENCHMARK_ITEM), (8, "éa b")]) == {
        1: (12, list(range(1, 11)), [7]),
        2: (9, [], []),
        3: (6, [3, 4], [8]),
        4: (1, [], []),
    }


@pytest.mark.parametrize(
    ("span", "gram", "lengths"),
    [(10, 6, [10, 11, 40]), (10, 6, [3, 5, 7, 9, 30]), (7, 2, [20])],
)
def test_finds_all_overlaps_with_tied_hashes(spark, span, gram, lengths):
    rng = random.Random(span + len(lengths))
    items = [
        (item_id, " ".join(rng.choices("ab", k=length)))
        for item_id, length in enumerate(lengths)
    ]
    items.append((99, "a " * 12))
    texts = {
        doc_id: " ".join(rng.choices("aab", k=rng.randrange(120)))
        for doc_id in range(150)
    }
    expected = brute_force.contamination(texts, items, span)
    assert sum(bool(positions) for _, positions, _ in expected.values()) > 30
    assert found(spark, texts, items, span=span, gram=gram) == expected


def test_finds_overlap_at_end_of_long_document(spark):
    texts = {1: make_prose(200_000, 1) + " " + BENCHMARK_ITEM, 2: "x" * 1_000_000}
    assert found(spark, texts, [(7, BENCHMARK_ITEM)]) == {
        1: (200_012, list(range(200_000, 200_012)), [7]),
        2: (1, [], []),
    }


def test_handles_nulls_duplicates_and_conflicting_columns(spark, either_join):
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (4, "clean"),
        (4, "also clean"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "words", "position", "item_id", "n_hit"
    )
    items_df = with_conflicting_columns(
        benchmark(
            spark,
            [
                (7, BENCHMARK_ITEM),
                (7, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (8, None),
                (9, "?!"),
            ],
        ),
        "doc_id",
        "gram",
    )
    assert collect_sorted_rows(
        find_contamination(docs, items_df), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (None, 12, 12, [7]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 12, 12, [7]),
        (4, 1, 0, []),
        (4, 2, 0, []),
    ]
    clean_df = drop_contaminated(docs, items_df)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (2,), (4,), (4,)]


def test_extends_shared_prefix_once_and_avoids_shuffling_clean_texts(
    spark, either_join
):
    prompt = " ".join(BENCHMARK_ITEM.split()[:9])
    items = [(item_id, f"{prompt} item{item_id} end") for item_id in range(2000)]
    texts = {
        doc_id: f"text{doc_id} {prompt} {'item7' if doc_id < 3 else doc_id}"
        for doc_id in range(1000)
    }
    docs = documents(spark, texts)
    index = _BenchmarkIndex(benchmark(spark, items), span=10, gram=6)
    hits_df = index.extend(index.probes(docs))
    assert collect_sorted_rows(hits_df.distinct(), "doc_id", "hit") == [
        (doc_id, list(range(1, 11))) for doc_id in range(3)
    ]
    assert count_shuffled_rows(hits_df, "doc_id") < 20 * len(texts)
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.count() == 997 and count_shuffled_rows(clean_df, "text") < 10


def test_handles_empty_inputs(spark):
    assert found(spark, {}, [(7, BENCHMARK_ITEM)]) == {}
    assert found(spark, {1: BENCHMARK_ITEM}, []) == {1: (12, [], [])}


def test_report_matches_reference_sql(spark, small_dir):
    report = contamination_report(spark, small_dir).toArrow()
    assert any(report["contaminated"].to_pylist())
    assert_same_rows(report, run_corpus_sql(CONTAMINATION_REPORT, small_dir))
