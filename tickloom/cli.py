"""Run a job from the command line: ``python -m tickloom <job> --data-dir <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tickloom.functions.drift import DriftPolicy
from tickloom.plans import (
    downloads,
    drift,
    forecasts,
    monitoring,
    prices,
    questions,
    registry,
    release,
    risk,
    samples,
    search,
    training,
    workflow,
)
from tickloom.session import build_session
from tickloom.sources.environment import with_environment, with_published_samples
from tickloom.sources.inputs import Overlay
from tickloom.sources.tables import SnapshotTable
from tickloom.streaming import endpoints, market, monitors
from tickloom.streaming.runner import Pace

_DATA_MODULES = (prices, downloads, samples, risk, drift, search, questions)
_MODEL_MODULES = (registry, release, forecasts, monitoring, training, workflow)
_STREAMING_MODULES = (endpoints, market, monitors)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for module in (*_DATA_MODULES, *_MODEL_MODULES, *_STREAMING_MODULES)
    for job in module.JOBS
}

_KEY_VALUE_ARG = {
    "nargs": "+",
    "type": lambda pair: pair.split("=", 1),
    "metavar": "NAME=VALUE",
}
_POLICY_FIELD_TYPES = {"buckets": int, "warning": float, "critical": float}

# argparse settings for each job parameter exposed on the command line.
_OPTIONS = {
    "env": {"help": "dev, acc or prd"},
    "git_sha": {"help": "the commit that is recorded with the models"},
    "branch": {"help": "the branch that is recorded with the models"},
    "job_run_id": {"help": "repeat an id to resume that run"},
    "tags": _KEY_VALUE_ARG,
    "from_history": {
        "action": "store_true",
        "help": "train on the merged history instead of the raw feed",
    },
    "symbols": {"nargs": "+", "help": "roll these back to their previous version"},
    "baseline_dir": {"help": "the output folder of baseline_quantile_edges"},
    "index_dir": {"help": "the output folder of build_tfidf_index"},
    "strict": {
        "action": "store_true",
        "help": "fail unless every symbol can be served",
    },
    "features": {"nargs": "+"},
    "cutoff": {"type": date.fromisoformat, "help": "the day after the baseline period"},
    "first_load_end": {"type": date.fromisoformat},
    "from_version": {"type": int},
    "length": {"type": int, "help": "bars per window"},
    "steps": {"type": int, "help": "how far to forecast"},
    "top": {"type": int},
    "k": {"type": int, "help": "documents per question"},
    "query": {},
    "golden_files": {"help": "a <symbol>.jsonl file, or a folder of them"},
    "configs_path": {"help": "a Parquet table of configs"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run one job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="the folder of input tables, or catalog:<schema>",
        )
        subparser.add_argument(
            "--tables",
            **_KEY_VALUE_ARG,
            help="input tables to read from the catalog, as price_bars=market.bars",
        )
        subparser.add_argument(
            "--samples-schema",
            help="read this schema's train_set and test_set as the stored samples",
        )
        subparser.add_argument(
            "--env-dir",
            help="also read the samples and models stored in <output-dir>/<env>",
        )
        subparser.add_argument(
            "--output-dir",
            help="where results are stored; without it the first rows are shown",
        )
        for option in _OPTIONS:
            if option in parameters:
                subparser.add_argument(
                    "--" + option.replace("_", "-"), **_OPTIONS[option]
                )
        if "policy" in parameters:
            for option, field_type in _POLICY_FIELD_TYPES.items():
                subparser.add_argument(
                    f"--{option}",
                    type=field_type,
                    help=f"for drift; {getattr(DriftPolicy, option)} by default",
                )
        if "pace" in parameters:
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--interval",
                help="keep running, with a batch every so often, as in '30 seconds'",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    output_dir = options.pop("output_dir", None)
    parameters = inspect.signature(JOBS[job_name]).parameters
    if "pace" in parameters:
        options["pace"] = Pace(
            options.pop("files_per_batch", None), options.pop("interval", None)
        )
    if "policy" in parameters:
        options["policy"] = DriftPolicy(
            **{
                option: options.pop(option)
                for option in _POLICY_FIELD_TYPES
                if option in options
            }
        )
    if "tags" in options:
        options["tags"] = dict(options["tags"])
    if "output_dir" in parameters:
        options["output_dir"] = output_dir

    logging.basicConfig()
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = build_session(f"tickloom {job_name}")
    if "tables" in options:
        data_dir = Overlay(data_dir, dict(options.pop("tables")))
    if "env_dir" in options:
        data_dir = with_environment(spark, data_dir, options.pop("env_dir"))
    if "samples_schema" in options:
        data_dir = with_published_samples(
            spark, data_dir, options.pop("samples_schema")
        )
    result_df = JOBS[job_name](spark, data_dir, **options)
    if output_dir is None:
        result_df.show()
    elif "output_dir" not in parameters:
        SnapshotTable(spark, output_dir, job_name).replace(result_df)
