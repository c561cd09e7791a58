import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from pairsim.jobs.pair_files import (
    export_pair_files,
    ingest_pair_files,
    load_by_roles,
    load_stage,
    read_raw_records,
)
from pairsim.sources.line_archive import restore_files
from pairsim.sources.pair_files import (
    PairColumns,
    load_splits,
    read_pairs,
    read_template,
    validate_files,
)
from tests.odd_tables import BOM, TEXTS
from tests.support import (
    NAN,
    make_input_df,
    pair,
    read_csv_folder,
    collect_sorted_rows,
    count_shuffled_rows,
)

# Synthetic test data with one deliberately invalid record.
SAMPLE_CSV = 'id,sentence_1,sentence_2,label\n007,"a, ""b""","x\ny",1.0\n008,NA, pad ,2\n009,"",한국어,\n'
COLUMNS = ("record_no", "id", "sentence_1", "sentence_2")


def _write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def _make_edge_case_csv(seed: int, n_records: int) -> tuple[str, list[tuple]]:
    """Return CSV text written by Python's csv module and the rows expected from parsing it."""
    rng = random.Random(seed)
    texts = [*TEXTS[1:], "\n" * 400, '"\n' * 150, f"\n{BOM}" * 40]
    header = rng.sample(["id", "sentence_1", "sentence_2", "other" + "\n" * 300], 4)
    records = [dict(zip(header, rng.choices(texts, k=4))) for _ in range(n_records)]
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
    )
    writer.writeheader()
    writer.writerows(records)
    rows = [
        (i, *(record[name] or None for name in COLUMNS[1:]))
        for i, record in enumerate(records)
    ]
    return BOM * (seed % 2) + buffer.getvalue(), rows


def test_read_pairs_preserves_quotes_newlines_and_leading_zeros(spark, tmp_path):
    pairs = read_pairs(
        spark, {"train": _write_file(tmp_path / "train.csv", SAMPLE_CSV)}
    )
    assert collect_sorted_rows(pairs, *COLUMNS, "label", "fault") == [
        (0, "007", 'a, "b"', "x\ny", 1.0, None),
        (1, "008", "NA", " pad ", 2.0, None),
        (2, "009", None, "한국어", None, "bad_sentence"),
    ]


def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(Exception, match="never closed in .*broken.csv"):
        read_pairs(
            spark,
            {
                "train": _write_file(
                    tmp_path / "broken.csv", SAMPLE_CSV + '010,"open,b,1\n011,a,b,1\n'
                )
            },
        )


@pytest.mark.parametrize("split_bytes", [2**20, 50])
def test_mid_field_quotes_are_parsed_as_literals(spark, tmp_path, setting, split_bytes):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    text = 'id,sentence_1,sentence_2\n1,a 5" disk,b\n2,some words,more words\n3,c,a 3" disk\n4,"x"y"z,"p\nq"\n'
    assert collect_sorted_rows(
        read_pairs(spark, {"train": _write_file(tmp_path / "train.csv", text)}),
        *COLUMNS,
        "fault",
    ) == [
        (0, "1", 'a 5" disk', "b", None),
        (1, "2", "some words", "more words", None),
        (2, "3", "c", 'a 3" disk', None),
        (3, "4", 'xy"z', "p\nq", None),
    ]


def test_parsing_random_quotes_matches_python_csv_reader(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 97)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    text = (
        "id,sentence_1,sentence_2\n"
        + "".join(random.Random(1).choices('a"",\n', k=3000))
        + 'a"\n'
    )
    records = [record for record in csv.reader(io.StringIO(text)) if record][1:]
    expected = [
        (i, *[value or None for value in (record + [""] * 3)[:3]])
        for i, record in enumerate(records)
    ]
    assert (
        collect_sorted_rows(
            read_pairs(spark, {"dev": _write_file(tmp_path / "jumble.csv", text)}),
            *COLUMNS,
        )
        == expected
    )


def test_loads_custom_files_by_column_roles(spark, tmp_path, out_dir):
    _write_file(
        tmp_path / "train/a.csv",
        'key,q,a,low,high\n1,x,5" y,1,2e0\n2,,y,1,2\n3,x\n,NA, ,1,\n',
    )
    _write_file(tmp_path / "train/b.csv", "a,q,key,low\ny,x,4,1\n")
    paths = {"train": str(tmp_path / "train"), "predict": str(tmp_path / "train/a.csv")}
    assert collect_sorted_rows(
        load_by_roles(spark, paths, out_dir, ["a", "q"], ["high", "low"], ["key"])
    ) == [
        ("predict", 0, '5" y[SEP]x', None),
        ("predict", 3, " [SEP]NA", None),
        ("train", 0, '5" y[SEP]x', [2.0, 1.0]),
        ("train", 3, " [SEP]NA", None),
        ("train", 4, "y[SEP]x", None),
    ]
    quarantine = spark.read.parquet(f"{out_dir}/records/status=quarantined/split=train")
    assert collect_sorted_rows(quarantine, "row_idx", "fault") == [
        (1, "bad_sentence"),
        (2, "bad_fields"),
    ]
    with pytest.raises(ValueError, match=r"csv lacks the columns \['id'\]"):
        load_by_roles(spark, paths, out_dir, ["a", "q"])


def test_reads_records_across_partition_boundaries(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 257)
    expected = []
    for seed in range(4):
        text, rows = _make_edge_case_csv(seed, 30)
        _write_file(tmp_path / f"part {seed}+%.csv", text)
        expected += [(f"part {seed}+%.csv", *row) for row in rows]
    assert (
        collect_sorted_rows(
            read_pairs(spark, {"dev": str(tmp_path)}), "file_name", *COLUMNS
        )
        == expected
    )


def test_restored_part_files_match_original_file(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.shuffle.partitions", 40)
    text, expected = _make_edge_case_csv(1, 60)
    lines = [
        (line_no, "big.csv", "train", line)
        for line_no, line in enumerate(text.split("\n")[:-1])
    ]
    paths = restore_files(make_input_df(spark, "csv_lines", lines), ["train", "dev"])
    assert len(list(Path(paths["train"]).glob("*/part-*"))) > 20
    assert collect_sorted_rows(read_pairs(spark, paths), *COLUMNS) == expected


def test_read_pairs_keeps_checkpoints_small_and_shuffles_no_records(spark, tmp_path):
    def get_checkpoint_bytes() -> int:
        return sum(
            path.stat().st_size
            for path in Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*")
        )

    rng = random.Random(1)
    bytes_before = get_checkpoint_bytes()
    records = "".join(
        f'{i},"{rng.randbytes(40).hex()}\nmore",b\n' for i in range(20_000)
    )
    pairs = read_pairs(
        spark,
        {
            "train": _write_file(
                tmp_path / "train.csv", "id,sentence_1,sentence_2\n" + records
            )
        },
    )
    assert (
        pairs.filter("int(id) = row_idx AND endswith(sentence_1, 'more')").count()
        == 20_000
    )
    assert (
        count_shuffled_rows(pairs) == 0
        and get_checkpoint_bytes() - bytes_before < len(records) / 100
    )


def test_reads_headers_and_records_spanning_multiple_chunks(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 10_000)
    long_text = "some words\n" * 3000
    text = (
        "\n" * 12_000
        + f'id,"{long_text}",sentence_1,sentence_2\n1,,"{long_text}",b\n2,,{"x" * 25_000},"{long_text}"\n3,,a,b'
    )
    pairs = read_pairs(spark, {"train": _write_file(tmp_path / "train.csv", text)})
    assert collect_sorted_rows(pairs, *COLUMNS) == [
        (0, "1", long_text, "b"),
        (1, "2", "x" * 25_000, long_text),
        (2, "3", "a", "b"),
    ]


def test_chunks_are_stable_across_passes_and_modified_file_raises(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    text, expected = _make_edge_case_csv(2, 30)
    pairs = read_pairs(spark, {"dev": _write_file(tmp_path / "dev.csv", text)})
    setting("spark.sql.files.maxPartitionBytes", 777)
    assert collect_sorted_rows(pairs, *COLUMNS) == expected

    pairs = read_pairs(spark, {"dev": _write_file(tmp_path / "other.csv", SAMPLE_CSV)})
    _write_file(tmp_path / "other.csv", SAMPLE_CSV.replace("NA", ""))
    with pytest.raises(Exception, match="other.csv changed while it was being read"):
        pairs.collect()


def test_validation_uses_configured_label_column(spark, tmp_path):
    for name, text in {
        "a": "id,sentence_1,sentence_2,score\n1,a,b,x\n",
        "b": "label\n",
        "c": "\n",
    }.items():
        _write_file(tmp_path / f"{name}.csv", text)
    report = validate_files(spark, {"train": str(tmp_path)}, PairColumns(label="score"))
    assert collect_sorted_rows(report, "file_name", "has_label", "bad_label") == [
        ("a.csv", True, 1),
        ("b.csv", False, 0),
    ]


def test_ingest_quarantines_invalid_records_and_is_idempotent(spark, tmp_path, out_dir):
    paths = {
        "train": _write_file(tmp_path / "a.csv", SAMPLE_CSV),
        "predict": _write_file(tmp_path / "b.csv", SAMPLE_CSV),
    }
    ingest_pair_files(spark, {**paths, "dev": paths["train"]}, out_dir)
    valid_pairs = ingest_pair_files(spark, paths, out_dir)
    assert collect_sorted_rows(valid_pairs, "split", "label") == [
        ("predict", None),
        ("predict", None),
        ("train", 1.0),
        ("train", 2.0),
    ]
    quarantine = spark.read.parquet(f"{out_dir}/records/status=quarantined/split=train")
    assert collect_sorted_rows(
        quarantine, "file_name", "record_no", "fault", "record"
    ) == [("a.csv", 2, "bad_sentence", '009,"",한국어,')]


def test_load_stage_reads_only_required_splits_and_reports_unreadable_files(
    spark, tmp_path, out_dir
):
    _write_file(tmp_path / "dev" / "b.csv", SAMPLE_CSV)
    _write_file(tmp_path / "dev" / "a.csv", "sentence_1,label\nx,1\n")
    paths = {
        "train": str(tmp_path / "absent"),
        "test": str(tmp_path / "dev"),
        "predict": str(tmp_path / "dev/b.csv"),
    }
    assert collect_sorted_rows(load_stage(spark, paths, "test", out_dir)) == [
        ("predict", 0, 'a, "b"[SEP]x\ny', None),
        ("predict", 1, "NA[SEP] pad ", None),
        ("test", 0, 'a, "b"[SEP]x\ny', [1.0]),
        ("test", 1, "NA[SEP] pad ", [2.0]),
    ]
    report = spark.read.parquet(f"{out_dir}/unreadable_files")
    assert collect_sorted_rows(report, "file_name", "missing") == [
        ("a.csv", ["id", "sentence_2"])
    ]
    with pytest.raises(ValueError, match="stage"):
        load_splits(spark, paths, "tune")


def test_read_template_preserves_columns_and_row_order(spark, tmp_path):
    _write_file(tmp_path / "2.csv", "target,note.x,id\n0,last,003")
    _write_file(tmp_path / "1.csv", "id,note.x,target\n002,,0\n001,a,0\n")
    template = read_template(spark, str(tmp_path))
    assert template.columns == ["row_idx", "id", "note.x", "target"]
    assert collect_sorted_rows(template) == [
        (0, "002", None, "0"),
        (1, "001", "a", "0"),
        (2, "003", "last", "0"),
    ]


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.tuples(
            st.text(), st.text(), st.floats(allow_nan=False, allow_infinity=False)
        ),
        min_size=100,
    )
)
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, records):
    rows = [
        pair(3 * i, "train", *record, id=record[1]) for i, record in enumerate(records)
    ]
    paths = export_pair_files(
        make_input_df(spark, "sentence_pairs", rows),
        str(tmp_path_factory.mktemp("export")),
    )
    expected = [
        ("train", i, b or None, a or None, b or None, label)
        for i, (a, b, label) in enumerate(records)
    ]
    assert collect_sorted_rows(read_raw_records(spark, paths)) == expected


@pytest.mark.parametrize("single_file", [False, True])
def test_exported_files_are_standard_csv_in_pair_order(
    spark, out_dir, setting, single_file
):
    setting("spark.sql.adaptive.enabled", False)
    texts = [*TEXTS, "nul\0byte", "\0"] * 8
    rows = [
        pair(pair_no, split, text, "b", NAN)
        for pair_no, text in enumerate(texts)
        for split in ("train", "dev")
    ]
    export_pair_files(
        make_input_df(spark, "sentence_pairs", [pair(1, "test", "stale", "output")]),
        out_dir,
    )
    paths = export_pair_files(
        make_input_df(spark, "sentence_pairs", rows[::-1]), out_dir, single_file
    )

    headers, records = read_csv_folder(paths["dev"])
    assert headers == {("id", "sentence_1", "sentence_2", "label")}
    assert records == [
        [f"{pair_no:05d}", text or "", "b", ""] for pair_no, text in enumerate(texts)
    ]
    assert (len(list(Path(paths["dev"]).glob("*.csv"))) == 1) == single_file
    assert read_csv_folder(paths["test"])[1] == []
