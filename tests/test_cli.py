import pytest

from pairsim.cli import main
from pairsim.jobs.pair_files import export_pair_files
from pairsim.models.store import SCORER_CLASSES, load_scorer
from pairsim.sources.tables import read_table
from tests.support import load, read_csv_folder


@pytest.fixture(scope="module")
def paths(spark, tiny_dir, tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("files")
    (folder / "template.csv").write_text(
        "id,target\n" + "0001,0\n" * len(load(tiny_dir, "submission_template"))
    )
    exported_paths = export_pair_files(
        read_table(spark, tiny_dir, "sentence_pairs"), str(folder)
    )
    return {**exported_paths, "template": str(folder / "template.csv")}


def _run_cli(command: str, *flags: str, **options) -> None:
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_augment_then_train_then_predict(spark, tiny_dir, paths, tmp_path):
    _run_cli(
        "augment",
        "--methods",
        "swap",
        "replace",
        data_dir=tiny_dir,
        out_dir=tmp_path / "more",
        copies=2,
        rate=0.2,
    )
    _run_cli(
        "train",
        "--no-shuffle",
        train_path=tmp_path / "more/train",
        dev_path=paths["dev"],
        out_dir=tmp_path / "run",
        model_path=tmp_path / "model",
        model_name="token_vectors",
        vocabulary=f"{tiny_dir}/wordpieces.parquet",
        max_epoch=2,
        batch_size=32,
        max_length=64,
        shards=2,
    )
    scorer = load_scorer(spark, str(tmp_path / "model"))
    assert (
        isinstance(scorer, SCORER_CLASSES["token_vectors"]) and scorer.max_length == 64
    )
    assert spark.read.parquet(str(tmp_path / "run/curve")).count() == 2
    steps_pdf = spark.read.parquet(str(tmp_path / "run/steps")).toPandas()
    assert (
        set(steps_pdf.epoch) == {0, 1}
        and steps_pdf.n.max() == 2 * 32
        and steps_pdf.train_loss.gt(0).all()
    )
    dev_metrics, test_metrics = (
        spark.read.parquet(str(tmp_path / "run/metrics")).orderBy("split").collect()
    )
    assert (
        dev_metrics[1:] == pytest.approx(test_metrics[1:]) and dev_metrics.pearson > 0.6
    )

    input_paths = {"predict_path": paths["predict"], "template_path": paths["template"]}
    _run_cli(
        "predict",
        "--single-file",
        model_path=tmp_path / "model",
        out_dir=tmp_path / "answer",
        **input_paths,
    )
    headers, records = read_csv_folder(tmp_path / "answer/submission")
    assert headers == {("id", "target")} and len(records) == len(
        load(tiny_dir, "submission_template")
    )


def test_supports_custom_column_names(spark, tmp_path):
    (tmp_path / "own.csv").write_text(
        "score,answer,question,key\n" + "5,a b,a b,1\n0,a,b,2\n" * 20
    )
    (tmp_path / "template.csv").write_text("id,target\n" + "1,0\n" * 40)
    column_args = ("--columns", "key", "question", "answer", "score")
    csv_path = tmp_path / "own.csv"
    _run_cli(
        "train",
        *column_args,
        train_path=csv_path,
        dev_path=csv_path,
        out_dir=tmp_path / "run",
    )
    input_paths = {"predict_path": csv_path, "template_path": tmp_path / "template.csv"}
    _run_cli(
        "predict",
        *column_args,
        model_path=tmp_path / "run/scorer",
        out_dir=tmp_path / "run",
        **input_paths,
    )
    assert [
        target for _, target in read_csv_folder(tmp_path / "run/submission")[1]
    ] == ["5.0", "0.0"] * 20


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"batch_size": 8}, "no use for --batch-size"),
        ({"model_name": "token_vectors"}, "needs --vocabulary"),
    ],
)
def test_train_exits_on_unsupported_or_missing_option(
    spark, paths, out_dir, options, message
):
    with pytest.raises(SystemExit, match=message):
        _run_cli(
            "train",
            train_path=paths["train"],
            dev_path=paths["dev"],
            out_dir=out_dir,
            **options,
        )


@pytest.mark.parametrize(
    ("name", "folders"),
    [("split_counts", ["result"]), ("ensemble_mean", ["ensemble", "result"])],
)
def test_query_writes_result_and_side_outputs(spark, tiny_dir, tmp_path, name, folders):
    _run_cli("query", name, data_dir=tiny_dir, out_dir=tmp_path)
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == folders
