"""The reviews and judgements in this file are synthetic test data."""

import csv
import random
from pathlib import Path

import pytest

from pairsim.cli import main
from pairsim.models import least_absolute
from tests.support import read_csv_folder

WORDS = [
    f"{letter}{number}" for letter in "abcdefghijklmnopqrst" for number in range(9)
]
HEADER = ["key", "the claim", "judge", "evidence", "grade"]
TEXT_COLUMN_NAMES = HEADER[1:4]
LENIENT_JUDGE = "o'brien\\"


def _write_csv(path: Path, header: list[str], records) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *records])
    return str(path)


def _make_judgements(n_records: int, seed: int) -> list[list]:
    """Generate records graded by word overlap between claim and evidence, plus 2 for the lenient judge."""
    rng, records = random.Random(seed), []
    for key in range(n_records):
        words = rng.sample(WORDS, 16)
        shift = rng.randrange(9)
        judge = rng.choice([LENIENT_JUDGE, "smith"])
        grade = 3 * (8 - shift) / (8 + shift) + 2 * (judge == LENIENT_JUDGE)
        records.append(
            [key, " ".join(words[:8]), judge, " ".join(words[shift : shift + 8]), grade]
        )
    return records


def test_cli_trains_and_predicts_with_single_text_column(spark, tmp_path):
    rng = random.Random(3)
    stars = {"superb": 5, "fine": 3, "awful": 1}
    reviews = [
        [" ".join([word, *rng.sample(WORDS, 5)]), stars[word]]
        for word in rng.choices(list(stars), k=400)
    ]
    path = _write_csv(tmp_path / "reviews.csv", ["review", "stars"], reviews)
    template = _write_csv(
        tmp_path / "template.csv", ["id", "target"], [[i, 0] for i in range(400)]
    )
    column_args = ["--text-columns", "review", "--target-column", "stars"]
    main(
        [
            "train",
            "--train-path",
            path,
            "--dev-path",
            path,
            "--out-dir",
            f"{tmp_path}/run",
            *column_args,
        ]
    )
    input_args = [
        "--model-path",
        f"{tmp_path}/run/scorer",
        "--predict-path",
        path,
        "--template-path",
        template,
    ]
    main(["predict", *input_args, "--out-dir", f"{tmp_path}/answer"])
    targets = [
        float(target)
        for _, target in read_csv_folder(tmp_path / "answer/submission")[1]
    ]
    assert targets == [grade for _, grade in reviews]


def test_codegen_method_limit_is_set_during_fit_and_restored_afterwards(
    spark, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    original_start_searches = least_absolute._start_searches

    def start_searches_spy(table, problems):
        limits.append(spark.conf.get(conf_key))
        return original_start_searches(table, problems)

    monkeypatch.setattr(least_absolute, "_start_searches", start_searches_spy)
    df = spark.range(50).selectExpr("id AS x", "1 + 2 * id AS label")
    (fit,) = least_absolute.minimise_absolute_error(
        df, [least_absolute.RegressionProblem(["x"])], rounds=1
    )
    assert fit.best()[0] == pytest.approx([1, 2])
    assert limits == ["8000"] and spark.conf.get(conf_key, None) is None
