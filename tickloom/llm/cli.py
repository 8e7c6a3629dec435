"""Run a corpus job from the command line: ``python -m tickloom.llm <job> --data-dir <in> --output-dir <out>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tickloom.llm.queries import JOBS, SECRET_SETTING
from tickloom.session import build_session
from tickloom.sources.tables import SnapshotTable


def common_options() -> argparse.ArgumentParser:
    """Return a parent parser with the options shared by all corpus commands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents.parquet and embeddings.parquet",
    )
    parser.add_argument("--output-dir", required=True, help="where results are stored")
    parser.add_argument(
        "--secret-file", type=Path, help="a local file with the secret for surrogates"
    )
    return parser


def start_session(name: str, secret_file: Path | None) -> SparkSession:
    """Start a command's Spark session. The secret is read from a file because arguments appear in the process list."""
    secret = secret_file and secret_file.read_text(encoding="utf-8").strip()
    if secret_file and not secret:
        raise ValueError(f"{secret_file} holds no secret")
    spark = build_session(f"tickloom {name}")
    if secret:
        spark.conf.set(SECRET_SETTING, secret)
    return spark


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Store the result of one job under its name."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="job")
    for job in JOBS:
        help_text = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__,
            help=help_text,
            description=help_text,
            parents=[common_options()],
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = start_session(args.name, args.secret_file)
    job_kwargs = (
        {"output_dir": args.output_dir}
        if "output_dir" in inspect.signature(args.job).parameters
        else {}
    )
    result = args.job(spark, args.data_dir, **job_kwargs)
    SnapshotTable(spark, args.output_dir, args.name, compression="zstd").replace(result)
