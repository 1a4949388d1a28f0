"""The command line: export or train from a run description, or score rows with a saved model."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidecast.plans.run_files import read_run_file
from tidecast.plans.training import Model
from tidecast.runtime import build_session
from tidecast.sources.csv_files import read_csv, read_csv_through_copy

FORMATS = ("csv", "parquet")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print a short summary of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        run_config, default_input = (
            (None, None) if args.command == "score" else read_run_file(args.description)
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    if not (path := args.input or default_input):
        parser.error("name the table with --input")
    if (
        file_format := args.format or path.rstrip("/").rpartition(".")[2]
    ) not in FORMATS:
        parser.error(f"cannot tell the format of {path}; pass --format")

    spark = build_session()
    df = (
        spark.read.parquet(path)
        if file_format == "parquet"
        else _read_csv(spark, path, args)
    )
    if args.command == "export":
        print(run_config.export(df, args.output).split_sizes)
    elif args.command == "train":
        run_config.train(df, args.output).scores.show()
    else:
        Model.load(spark, args.model).score(
            df, args.threshold, args.fill_gaps
        ).write.parquet(args.output)
    print(f"written to {args.output}")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input",
        help="a file or a folder of files; by default the one that the description names",
    )
    common.add_argument(
        "--output", required=True, help="a new folder on shared storage"
    )
    common.add_argument(
        "--format", choices=FORMATS, help="of the input; by default from its suffix"
    )
    common.add_argument(
        "--line-column",
        default="row_id",
        help="name for the line numbers of a CSV input",
    )
    common.add_argument(
        "--line-breaks",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    common.add_argument(
        "--copy",
        help="keep a Parquet copy of a CSV input here, and prefer it next time",
    )

    parser = argparse.ArgumentParser(prog="tidecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    summaries = {
        "export": "prepare a table and write it as CSV",
        "train": "prepare, tune, fit and score",
    }
    for name, summary in summaries.items():
        subparsers.add_parser(name, parents=[common], help=summary).add_argument(
            "description", help="YAML or JSON file"
        )
    score_parser = subparsers.add_parser(
        "score", parents=[common], help="add a saved model's predictions to rows"
    )
    score_parser.add_argument("model", help="the model folder of a training run")
    score_parser.add_argument(
        "--threshold",
        type=float,
        help="probability at which a two-class model picks its second class",
    )
    score_parser.add_argument(
        "--fill-gaps",
        action="store_true",
        help="interpolate missing numeric features in id order",
    )
    return parser


def _read_csv(spark: SparkSession, path: str, args: argparse.Namespace) -> DataFrame:
    options = {"id_column": args.line_column, "line_breaks": args.line_breaks}
    return (
        read_csv_through_copy(spark, path, args.copy, **options)
        if args.copy
        else read_csv(spark, path, **options)
    )
