"""Command-line interface: `python -m pairsim <command>` or `spark-submit pairsim/__main__.py <command>`."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pairsim.defaults import LABELLED_SPLITS, MAX_LENGTH, SEED
from pairsim.functions.features import overlap_score
from pairsim.jobs.augmentation import augment_training_set
from pairsim.jobs.inference import run_inference, predict_by_columns
from pairsim.jobs.training import train_job, train_on_columns
from pairsim.models.additive import AdditiveTrainer
from pairsim.models.base import Trainer
from pairsim.models.boosted import BoostedTrainer
from pairsim.models.epochs import EpochTrainer
from pairsim.models.parallel_training import NetworkTrainer
from pairsim.models.store import load_scorer
from pairsim.models.synchronous_training import SynchronousTrainer
from pairsim.models.text_columns import TextColumnsScorer
from pairsim.models.token_vectors import TokenVectorModel
from pairsim.operators.augment import METHODS, RATE, SYNONYM_METHODS
from pairsim.plans.catalog import get_all_queries
from pairsim.session import build_session
from pairsim.sources.pair_files import PairColumns, read_template
from pairsim.sources.sinks import write_table
from pairsim.sources.tables import read_table

TRAINERS = {
    "additive": AdditiveTrainer,
    "boosted": BoostedTrainer,
    "token_vectors": NetworkTrainer,
    "exact_token_vectors": SynchronousTrainer,
}


def _build_trainer(spark: SparkSession, args: argparse.Namespace) -> Trainer:
    """Build the selected trainer from the CLI arguments. Exit with an error on options it does not support."""
    trainer_cls = TRAINERS[args.model_name]
    options = {
        "--max-epoch": (
            "epochs" if issubclass(trainer_cls, EpochTrainer) else "rounds",
            args.max_epoch,
        ),
        "--learning-rate": ("learning_rate", args.learning_rate),
        "--batch-size": ("batch_size", args.batch_size),
        "--shuffle": ("shuffle", args.shuffle),
        "--shards": ("shards", args.shards),
        "--seed": ("seed", args.seed),
        "--max-length": ("network", args.max_length),
        "--vocabulary": ("network", args.vocabulary),
    }
    field_names = {field.name for field in dataclasses.fields(trainer_cls)}
    unsupported = [
        flag
        for flag, (name, value) in options.items()
        if value is not None and name not in field_names
    ]
    if unsupported:
        raise SystemExit(
            f"the {args.model_name} model has no use for {', '.join(unsupported)}"
        )
    settings = {name: value for name, value in options.values() if value is not None}
    if issubclass(trainer_cls, EpochTrainer):
        if not args.vocabulary:
            raise SystemExit(f"the {args.model_name} model needs --vocabulary")
        wordpieces = spark.read.parquet(args.vocabulary)
        settings["network"] = TokenVectorModel.from_table(
            wordpieces, args.max_length or MAX_LENGTH
        )
    return trainer_cls(**settings)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = dict(
        zip(
            LABELLED_SPLITS,
            (args.train_path, args.dev_path, args.test_path or args.dev_path),
        )
    )
    if args.text_columns:
        if args.model_name != "additive" or args.columns:
            raise SystemExit(
                "--text-columns goes with the additive model, and without --columns"
            )
        column_args = (
            args.text_columns,
            args.target_column or "label",
            args.dropped_columns or (),
        )
        train_on_columns(
            spark,
            paths,
            args.out_dir,
            *column_args,
            _build_trainer(spark, args),
            args.model_path,
        )
    elif args.target_column or args.dropped_columns:
        raise SystemExit("--target-column and --dropped-columns need --text-columns")
    else:
        train_job(
            spark,
            paths,
            args.out_dir,
            _build_trainer(spark, args),
            args.model_path,
            PairColumns(*args.columns),
        )
    spark.read.parquet(f"{args.out_dir}/curve").orderBy("round_no").show(1000)
    spark.read.parquet(f"{args.out_dir}/metrics").orderBy("split").show()


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    scorer = load_scorer(spark, args.model_path) if args.model_path else overlap_score()
    if isinstance(scorer, TextColumnsScorer):
        if args.columns:
            raise SystemExit(
                f"this scorer has no use for --columns; it reads {', '.join(scorer.text_columns)}"
            )
        template = read_template(spark, args.template_path)
        predict_by_columns(
            spark, scorer, args.predict_path, template, args.out_dir, args.single_file
        )
    else:
        paths = args.predict_path, args.template_path, args.out_dir
        run_inference(
            spark, scorer, *paths, None, args.single_file, PairColumns(*args.columns)
        )


def _run_augment(spark: SparkSession, args: argparse.Namespace) -> None:
    pairs = read_table(spark, args.data_dir, "sentence_pairs")
    synonyms = (
        read_table(spark, args.data_dir, "synonyms")
        if set(args.methods) & set(SYNONYM_METHODS)
        else None
    )
    translations = (
        read_table(spark, args.data_dir, "translations")
        if "back" in args.methods
        else None
    )
    augment_training_set(
        pairs,
        synonyms,
        translations,
        args.out_dir,
        args.methods,
        args.copies,
        args.rate,
        args.seed,
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    writes_files = "out_dir" in inspect.signature(query).parameters
    result = query(
        spark, args.data_dir, **({"out_dir": args.out_dir} if writes_files else {})
    )
    (write_table(result, f"{args.out_dir}/result") if args.out_dir else result).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pairsim", description="Sentence-pair similarity on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", help="fit, validate, test and save a scorer from CSV files"
    )
    train.set_defaults(run=_train)
    for flag in ("--train-path", "--dev-path", "--out-dir"):
        train.add_argument(flag, required=True)
    train.add_argument("--test-path", help="default: the dev path")
    train.add_argument(
        "--model-path", help="where to save the scorer; default: OUT_DIR/scorer"
    )
    train.add_argument("--model-name", choices=TRAINERS, default="additive")
    train.add_argument(
        "--max-epoch",
        type=int,
        help="epochs of token vectors, or rounds of the other models",
    )
    train.add_argument("--learning-rate", type=float)
    train.add_argument("--seed", type=int)
    column_group = train.add_argument_group("for files with any number of text columns")
    column_group.add_argument(
        "--text-columns",
        nargs="+",
        metavar="NAME",
        help="the scorer is saved with these, for predict",
    )
    column_group.add_argument("--target-column", metavar="NAME", help="default: label")
    column_group.add_argument(
        "--dropped-columns",
        nargs="+",
        metavar="NAME",
        help="required, but hidden from the scorer",
    )
    network_group = train.add_argument_group("for token vectors")
    network_group.add_argument(
        "--vocabulary", help="Parquet table of token_id, token and embedding"
    )
    network_group.add_argument("--batch-size", type=int)
    network_group.add_argument("--max-length", type=int)
    network_group.add_argument(
        "--shards", type=int, help="how many tasks train at once"
    )
    network_group.add_argument("--shuffle", action=argparse.BooleanOptionalAction)

    predict = subparsers.add_parser(
        "predict", help="score CSV files and fill a submission template"
    )
    predict.set_defaults(run=_run_predict)
    for flag in ("--predict-path", "--template-path", "--out-dir"):
        predict.add_argument(flag, required=True)
    predict.add_argument("--model-path", help="a saved scorer; default: word overlap")
    predict.add_argument("--single-file", action="store_true")
    for subparser in (train, predict):
        metavars = tuple(map(str.upper, PairColumns._fields))
        subparser.add_argument(
            "--columns",
            nargs=4,
            metavar=metavars,
            default=(),
            help="their names in the files' headers",
        )

    augment = subparsers.add_parser(
        "augment", help="write an enlarged training set as CSV files"
    )
    augment.set_defaults(run=_run_augment)
    for flag in ("--data-dir", "--out-dir"):
        augment.add_argument(flag, required=True)
    augment.add_argument("--methods", nargs="+", choices=METHODS, default=METHODS)
    augment.add_argument("--copies", type=int, default=1)
    augment.add_argument("--rate", type=float, default=RATE)
    augment.add_argument("--seed", type=int, default=SEED)

    summaries = (
        f"  {name:28} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in get_all_queries().items()
    )
    query = subparsers.add_parser(
        "query",
        help="run a ready-made query over a folder of tables",
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--out-dir", help="keep the result and the query's own files here"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
