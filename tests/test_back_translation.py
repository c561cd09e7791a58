import uuid
from pathlib import Path

import pytest

from pairsim.jobs.augmentation import BackTranslation
from pairsim.operators.side_table import MAX_BROADCAST_BYTES_KEY, MaterializedTable
from pairsim.sources.keyed_table import KeyedTable
from tests.support import (
    make_input_df,
    pair,
    collect_sorted_rows,
    count_shuffled_rows,
    stage_figures,
)

# The language pairs and translations below are synthetic test data.
CACHED_TRANSLATIONS = [
    (1, "ko", "en", "s0", "old"),
    (2, "ko", "en", "s0", "stored"),
    (3, "ko", "en", "s0", " "),
    (4, "en", "ko", "stored", "home"),
    (5, "ko", "en", "s1", None),
    (6, "ko", "ja", "s2", "elsewhere"),
    (7, "en", "ko", "en:s3", "known"),
]
PAIRS = [pair(pair_no, "train", "s0", f"s{pair_no}") for pair_no in range(10)] + [
    pair(20, "train", None, " "),
    pair(21, "dev", "unseen", "unseen"),
]
EXPECTED = sorted(
    [("s0", "stored", "home", True, True), ("s3", "en:s3", "known", False, True)]
    + [
        (f"s{n}", f"en:s{n}", f"ko:en:s{n}", False, False)
        for n in range(10)
        if n not in (0, 3)
    ]
)


def _make_fake_translator(
    log_dir: Path, crash_on: str | None = None, fail_on: str | None = None
):
    """Build a fake translator that prefixes the target language and logs each processed text under `log_dir`."""
    log_dir.mkdir(exist_ok=True)

    def load_translator(from_lang, to_lang):
        def translate(texts):
            if crash_on in texts:
                raise ConnectionError("the service is down")
            (log_dir / uuid.uuid4().hex).write_text("\n".join(texts))
            return [" " if text == fail_on else f"{to_lang}:{text}" for text in texts]

        return translate

    return load_translator


def _read_logged_calls(log_dir: Path) -> list[str]:
    return sorted(
        text for path in log_dir.iterdir() for text in path.read_text().splitlines()
    )


def _make_job(spark, translator, out_dir: str, **settings) -> BackTranslation:
    return BackTranslation(
        make_input_df(spark, "translations", CACHED_TRANSLATIONS),
        translator,
        out_dir,
        **settings,
    )


def _read_stored_translations(job: BackTranslation):
    return job.store("ko", "en").read().union(job.store("en", "ko").read())


def test_cache_misses_are_translated_once_across_reruns(spark, tmp_path, out_dir):
    job = _make_job(
        spark, _make_fake_translator(tmp_path / "calls"), out_dir, batch_size=2
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(job.run(make_input_df(spark, "sentence_pairs", PAIRS)))
            == EXPECTED
        )
    cache_misses = [f"s{n}" for n in range(1, 10)] + [
        f"en:s{n}" for n in range(1, 10) if n != 3
    ]
    assert _read_logged_calls(tmp_path / "calls") == sorted(cache_misses)
    assert collect_sorted_rows(
        _read_stored_translations(job).filter("NOT given"), "text"
    ) == [(text,) for text in sorted(cache_misses)]


def test_restart_does_not_retranslate_stored_texts(spark, tmp_path, out_dir):
    pairs_df = make_input_df(spark, "sentence_pairs", PAIRS)
    failing_job = _make_job(
        spark,
        _make_fake_translator(tmp_path / "first", crash_on="en:s7"),
        out_dir,
        texts_per_commit=3,
    )
    with pytest.raises(Exception, match="the service is down"):
        failing_job.run(pairs_df)
    stored_texts = {
        text
        for (text,) in collect_sorted_rows(
            _read_stored_translations(failing_job), "text"
        )
    }
    assert {f"s{n}" for n in range(10)} <= stored_texts

    assert (
        collect_sorted_rows(
            _make_job(spark, _make_fake_translator(tmp_path / "second"), out_dir).run(
                pairs_df
            )
        )
        == EXPECTED
    )
    assert not stored_texts & set(_read_logged_calls(tmp_path / "second"))


def test_second_pivot_in_same_directory_uses_its_own_provided_translations(
    spark, tmp_path, out_dir
):
    pairs_df = make_input_df(spark, "sentence_pairs", [pair(0, "train", "s2", None)])
    _make_job(spark, _make_fake_translator(tmp_path / "first"), out_dir).run(pairs_df)
    second_job = _make_job(
        spark, _make_fake_translator(tmp_path / "second"), out_dir, pivot="ja"
    )
    assert collect_sorted_rows(second_job.run(pairs_df)) == [
        ("s2", "elsewhere", "ko:elsewhere", True, False)
    ]
    assert _read_logged_calls(tmp_path / "second") == ["elsewhere"]
    assert collect_sorted_rows(second_job.store("ko", "ja").read()) == [
        ("ko", "ja", "s2", "elsewhere", True, 6)
    ]


def test_newly_provided_translations_override_older_and_fetched_ones_without_translator_calls(
    spark, tmp_path, out_dir
):
    pairs_df = make_input_df(spark, "sentence_pairs", [pair(0, "train", "s0", "s4")])
    _make_job(spark, _make_fake_translator(tmp_path / "first"), out_dir).run(pairs_df)
    newer_rows = [
        (8, "ko", "en", "s0", "better"),
        (9, "en", "ko", "better", "back"),
        (10, "ko", "en", "s0", None),
    ]
    late_rows = [(0, "ko", "en", "s4", "better"), (-1, "ko", "en", "s0", "stale")]
    translations_df = make_input_df(
        spark, "translations", CACHED_TRANSLATIONS + newer_rows + late_rows
    )
    paraphrases_df = BackTranslation(
        translations_df, _make_fake_translator(tmp_path / "second"), out_dir
    ).run(pairs_df)
    assert collect_sorted_rows(paraphrases_df) == [
        (sentence, "better", "back", True, True) for sentence in ("s0", "s4")
    ]
    assert _read_logged_calls(tmp_path / "second") == []


def test_pivot_must_differ_from_source_language(spark, tmp_path, out_dir):
    with pytest.raises(ValueError, match="must differ"):
        _make_job(spark, _make_fake_translator(tmp_path / "calls"), out_dir, pivot="ko")


def test_failed_translation_is_null_and_retried_on_next_run(spark, tmp_path, out_dir):
    pairs_df = make_input_df(spark, "sentence_pairs", PAIRS)
    first_run_df = _make_job(
        spark, _make_fake_translator(tmp_path / "first", fail_on="s5"), out_dir
    ).run(pairs_df)
    assert ("s5", None, None, False, False) in collect_sorted_rows(first_run_df)
    assert (
        collect_sorted_rows(
            _make_job(spark, _make_fake_translator(tmp_path / "second"), out_dir).run(
                pairs_df
            )
        )
        == EXPECTED
    )
    assert _read_logged_calls(tmp_path / "second") == ["en:s5", "s5"]


def test_each_direction_reads_store_once_and_results_survive_compaction(
    spark, tmp_path, out_dir, monkeypatch
):
    lookup_paths = []
    find = KeyedTable.find
    merge = KeyedTable.merge
    monkeypatch.setattr("pairsim.sources.keyed_table.KEPT_VERSIONS", 0)
    monkeypatch.setattr(
        KeyedTable,
        "find",
        lambda store, keys: lookup_paths.append(store.path) or find(store, keys),
    )
    monkeypatch.setattr(
        KeyedTable, "merge", lambda store, rows: merge(store, rows) or store.compact()
    )
    job = _make_job(
        spark, _make_fake_translator(tmp_path / "calls"), out_dir, texts_per_commit=5
    )
    assert (
        collect_sorted_rows(job.run(make_input_df(spark, "sentence_pairs", PAIRS)))
        == EXPECTED
    )
    assert lookup_paths == [f"{out_dir}/store/ko/en", f"{out_dir}/store/en/ko"]


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_small_lookup_in_large_store_shuffles_only_matching_rows(
    spark, tmp_path, out_dir, setting, broadcast_bytes
):
    setting(MAX_BROADCAST_BYTES_KEY, broadcast_bytes)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    bulk_df = spark.range(100, 20_100).selectExpr(
        "id", "'ko'", "'en'", "'s' || id", "'e' || id"
    )
    translations_df = make_input_df(spark, "translations", CACHED_TRANSLATIONS).union(
        bulk_df
    )
    job = BackTranslation(
        translations_df,
        _make_fake_translator(tmp_path / "calls"),
        out_dir,
        texts_per_bucket=3000,
    )
    pairs_df = make_input_df(spark, "sentence_pairs", [pair(0, "train", "s5", "s500")])
    assert collect_sorted_rows(job.run(pairs_df), "sentence", "paraphrase") == [
        ("s5", "ko:en:s5"),
        ("s500", "ko:e500"),
    ]

    store = job.store("ko", "en")
    matched_df = store.find(
        MaterializedTable(
            pairs_df.selectExpr("explode(array(sentence_1, sentence_2)) AS text"),
            "wanted",
        )
    )
    assert (
        len(store.manifest()) == 8
        and sum("bucket=" in path for path in matched_df.inputFiles()) <= 3
    )
    assert count_shuffled_rows(matched_df, "text") < 10


def test_translations_exceeding_bucket_capacity_are_stored_without_extra_shuffle(
    spark, tmp_path, out_dir, setting
):
    setting(MAX_BROADCAST_BYTES_KEY, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    pairs_df = make_input_df(
        spark,
        "sentence_pairs",
        [pair(pair_no, "train", f"s{pair_no}", None) for pair_no in range(4000)],
    )
    job = _make_job(
        spark,
        _make_fake_translator(tmp_path / "calls"),
        out_dir,
        texts_per_commit=2000,
        texts_per_bucket=600,
    )
    with stage_figures(spark) as metrics:
        paraphrases = collect_sorted_rows(job.run(pairs_df))
    extra_expected = [
        (f"s{n}", f"en:s{n}", f"ko:en:s{n}", False, False) for n in range(10, 4000)
    ]
    assert paraphrases == sorted(EXPECTED + extra_expected)
    assert (
        len(job.store("ko", "en").manifest()) == 8
        and _read_stored_translations(job).count() == 8000
    )
    assert len(_read_logged_calls(tmp_path / "calls")) == 8000 - 3
    # Each translation direction shuffles its texts twice, and the final join shuffles both results.
    assert 6 * 3900 < metrics["rows_shuffled"] < 7 * 4000
