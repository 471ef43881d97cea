"""Run any job from the command line. Each job's keyword-only arguments are exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, date, datetime
from types import UnionType

from pyspark.sql import DataFrame

from pricesieve import plans
from pricesieve.periods import Period
from pricesieve.session import build_session, tune_shuffle_partitions
from pricesieve.sources.tables import Inputs


def _find_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for module_name in plans.__all__:
        module = importlib.import_module(f"{plans.__name__}.{module_name}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                yield name, member


JOBS = dict(_find_jobs())


def instant(text: str) -> datetime:
    """Parse ``now`` or an ISO 8601 timestamp. A timestamp without an offset is treated as UTC."""
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def period(text: str) -> Period:
    """Parse ``START/END``, where an empty side is unbounded, or a lookback window such as ``60d/END``."""
    start, end = text.split("/")
    if start.endswith("d"):
        return Period.before(instant(end), int(start[:-1]))
    return Period(instant(start) if start else None, instant(end) if end else None)


def yes_or_no(text: str) -> bool:
    """Parse ``yes`` or ``no`` as a boolean."""
    return bool(("no", "yes").index(text))


_PARSERS = {
    bool: yes_or_no,
    datetime: instant,
    date: date.fromisoformat,
    Period: period,
}


def _add_option(
    subparser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    is_sequence = typing.get_origin(kind) is Sequence
    is_optional = isinstance(kind, UnionType)
    if is_sequence or is_optional:
        kind = typing.get_args(kind)[0]

    def option(text: str) -> object:
        return (
            None if is_optional and text == "none" else _PARSERS.get(kind, kind)(text)
        )

    default_label = " ".join(map(str, default)) if is_sequence else default
    flag = "--" + name.replace("_", "-")
    subparser.add_argument(
        flag,
        type=option,
        nargs="+" if is_sequence else None,
        default=default,
        help=f"default: {default_label}",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="pricesieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        type_hints = typing.get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            _add_option(subparser, option, type_hints[option], default)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=30,
            help="rows to print (default: 30)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    show_rows = options.pop("show")
    spark = build_session()
    tune_shuffle_partitions(spark, Inputs(spark, options["data_dir"]).stored_bytes())
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if show_rows:
        result_df.show(show_rows, truncate=40)
