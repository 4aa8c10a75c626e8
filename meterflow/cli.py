"""Command-line interface for running the batch pipeline, selected stages, or a single job.

::

    python -m meterflow batch --data DIR --out DIR [--stages clean store] [--period FIRST..LAST]
    python -m meterflow run load_profile --data DIR [--set day_type=Weekend] [--csv DIR]
    python -m meterflow import --csv DIR --data DIR
    python -m meterflow list
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from meterflow.functions.clock import Period
from meterflow.operators.cleaning import CleaningRules
from meterflow.plans import (
    anomalies,
    batch,
    cleaning,
    consumption,
    features,
    forecasting,
    ingest,
    loading,
    model_registry,
    quality,
    reports,
    shared_store,
    store,
    wind,
)
from meterflow.session import build_session
from meterflow.sources.files import write_csv
from meterflow.sources.schemas import DATASETS
from meterflow.sources.tables import Tables
from meterflow.sources.workspace import Workspace
from meterflow.streaming import jobs as streaming

_JOB_MODULES = (
    batch,
    ingest,
    cleaning,
    store,
    loading,
    shared_store,
    quality,
    features,
    consumption,
    wind,
    forecasting,
    model_registry,
    anomalies,
    reports,
    streaming,
)

# A job is any public function whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}


def _period(text: str) -> Period:
    first, last = text.split("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


def _switch(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text == "true"


def _names(text: str) -> list[str]:
    return text.split(",")


# Parsers for --set values, keyed by the job parameter's type annotation.
_TYPE_PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    bool: _switch,
    datetime: datetime.fromisoformat,
    Sequence[str]: _names,
    Period | None: lambda text: None if text == "all" else _period(text),
    CleaningRules: lambda text: CleaningRules(_period(text)),
    streaming.Pace: lambda text: streaming.Pace(every=text),
}


def _parse_job_arguments(
    job: Callable[..., DataFrame], out_dir: str | None, settings: Sequence[str]
) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    parsers = {
        name: _TYPE_PARSERS.get(parameters[name].annotation)
        for name in list(parameters)[2:]
    }
    arguments = {"out_dir": out_dir} if "out_dir" in parameters else {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if not parsers.get(name):
            supported = (
                ", ".join(name for name, parser in parsers.items() if parser) or "none"
            )
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has: {supported}"
            )
        arguments[name] = parsers[name](text)
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterflow", description="Spark jobs for hourly energy time series."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs")

    import_parser = subparsers.add_parser(
        "import", help="make input tables from plain CSV feeds"
    )
    import_parser.add_argument(
        "--csv",
        required=True,
        metavar="DIR",
        help="the folder of the <dataset>_raw.csv files",
    )
    import_parser.add_argument(
        "--data", required=True, metavar="DIR", help="the folder for the input tables"
    )

    batch_parser = subparsers.add_parser(
        "batch", help="run the stages from raw feeds to reports"
    )
    batch_parser.add_argument(
        "--stages",
        nargs="+",
        choices=batch.STAGES,
        default=batch.STAGES,
        help="default: all",
    )
    batch_parser.add_argument(
        "--period",
        type=_period,
        default=cleaning.DEFAULT_RULES.period,
        metavar="FIRST..LAST",
    )
    for dataset in DATASETS:
        batch_parser.add_argument(
            f"--{dataset.name}-period",
            type=_period,
            metavar="FIRST..LAST",
            help="default: --period",
        )
    batch_parser.add_argument(
        "--no-exports",
        dest="exports",
        action="store_false",
        help="write no CSV copies of the tables",
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--csv",
        metavar="DIR",
        help="write the whole result to DIR/JOB instead of showing it",
    )

    for subparser in (batch_parser, run_parser):
        subparser.add_argument(
            "--data",
            required=True,
            metavar="DIR",
            help="the folder of the input tables",
        )
        subparser.add_argument(
            "--out",
            required=subparser is batch_parser,
            metavar="DIR",
            help="the workspace to write to",
        )
    return parser


def _run_batch(args: argparse.Namespace) -> None:
    spark = build_session()
    periods = {
        dataset.name: getattr(args, f"{dataset.name}_period") or args.period
        for dataset in DATASETS
    }
    rules = CleaningRules(args.period, own_periods=periods)
    batch.run_stages(
        Tables(spark, args.data),
        Workspace(spark, args.out, exports=args.exports),
        args.stages,
        rules,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterflow").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "import":
        ingest.import_csv_feeds(build_session(), args.csv, args.data)
    elif args.command == "batch":
        _run_batch(args)
    else:
        try:
            arguments = _parse_job_arguments(JOBS[args.job], args.out, args.set)
        except ValueError as error:
            parser.error(str(error))
        result = JOBS[args.job](build_session(), args.data, **arguments)
        if args.csv:
            write_csv(result, f"{args.csv}/{args.job}")
        else:
            result.show(truncate=40)
