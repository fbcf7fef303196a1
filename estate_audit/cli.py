"""Command-line interface to run an audit, run a single job, or list the jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from estate_audit.jobs import Job, all_jobs
from estate_audit.reports.estate import Vms
from estate_audit.reports.publishing import run_audit
from estate_audit.session import start_session
from estate_audit.sources.exports import Exports, find_exports
from estate_audit.sources.readers import ExportError
from estate_audit.storage.tables import FORMATS, write_table

_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: json.loads,
    date: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("estate_audit").setLevel(logging.INFO)
    try:
        print(options.command(options))
    except FileExistsError as exc:
        print(f"error: {exc} exists already and is never overwritten", file=sys.stderr)
        return 1
    except (ExportError, ValueError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _audit(options: argparse.Namespace) -> str:
    spark = _get_or_create_session()
    locations = find_exports(spark, options.input) | dict(options.export)
    exports = Exports(
        spark, locations, _parse_column_lists(options.keep), options.keep_all
    )
    leading_columns = _parse_column_lists(options.leading)
    vm_scope = spark.read.text(options.vms) if options.vms else options.vm_rule
    run = run_audit(
        exports,
        options.output,
        options.stamp,
        options.format,
        leading_columns,
        covered=vm_scope,
    )
    return run.folder


def _job(options: argparse.Namespace) -> str:
    job = all_jobs()[options.name]
    parameters = {
        name: _parse_job_parameter(job, name, text) for name, text in options.set
    }
    if "output_dir" in inspect.signature(job).parameters:
        parameters["output_dir"] = options.output
    path = f"{options.output}/{options.result}"
    write_table(
        job(_get_or_create_session(), options.input, **parameters), path, options.format
    )
    return path


def _list(_options: argparse.Namespace) -> str:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_jobs().items()
    }
    return "\n".join(
        f"{name:32}{summary}" for name, summary in sorted(summaries.items())
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _parse_job_parameter(job: Job, name: str, text: str) -> Any:
    """Parse a job parameter using the type of its default value."""
    param_types = {
        p.name: type(p.default) for p in inspect.signature(job).parameters.values()
    }
    if param_types.get(name) not in _PARSERS:
        settable = ", ".join(
            param for param, type_ in param_types.items() if type_ in _PARSERS
        )
        raise ValueError(
            f"{job.__name__} has no setting {name}; it has: {settable or 'none'}"
        )
    return _PARSERS[param_types[name]](text)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_column_lists(assignments: list[tuple[str, str]]) -> dict[str, list[str]]:
    return {name: columns.split(",") for name, columns in assignments}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="estate_audit", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    append_kwargs = {"type": _assignment, "action": "append", "default": []}

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input", required=True, help="the folder that holds the exports"
    )
    io_parser.add_argument("--output", required=True, help="the folder to write to")
    io_parser.add_argument("--format", choices=FORMATS, default="parquet")

    audit = subparsers.add_parser(
        "audit", parents=[io_parser], help="publish the five reports"
    )
    audit.set_defaults(command=_audit)
    audit.add_argument(
        "--stamp", help="YYYYmmdd_HHMMSS; give it again to resume a stopped run"
    )
    audit.add_argument(
        "--export",
        metavar="NAME=PATH",
        help="an export kept elsewhere",
        **append_kwargs,
    )
    audit.add_argument(
        "--keep",
        metavar="EXPORT=A,B",
        help="further columns to report",
        **append_kwargs,
    )
    audit.add_argument(
        "--keep-all", action="store_true", help="report every unknown column"
    )
    scope_group = audit.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--vms", metavar="PATH", help="a file that names the VMs to cover, one a line"
    )
    scope_group.add_argument(
        "--all-vms",
        dest="vm_rule",
        action="store_const",
        const=Vms.ALL,
        default=Vms.WITH_DATABASES,
        help="also cover VMs without a database",
    )
    audit.add_argument(
        "--leading", metavar="REPORT=A,B", help="columns to put first", **append_kwargs
    )

    job = subparsers.add_parser(
        "job", parents=[io_parser], help="run one job and store its result"
    )
    job.set_defaults(command=_job)
    job.add_argument("name", choices=sorted(all_jobs()), metavar="NAME")
    job.add_argument(
        "--result", default="result", help="the name of the result's folder"
    )
    job.add_argument(
        "--set", metavar="NAME=VALUE", help="a setting of the job", **append_kwargs
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser
