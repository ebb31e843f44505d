"""Command-line interface to publish the report, run a query or start a streaming job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from wardledger.catalog import Query, all_queries, get_query_description
from wardledger.jobs.backfill import Backfill, ReportSlice
from wardledger.jobs.site_report import site_report
from wardledger.plans.scope import DEFAULT_SCOPE
from wardledger.session import session_builder
from wardledger.site import SiteSettings
from wardledger.sources.folders import store
from wardledger.sources.warehouse import Warehouse
from wardledger.streaming.aggregates import (
    DailyChargeTotals,
    EncounterCategories,
    ReversalAlerts,
)
from wardledger.streaming.billing import LedgerIngest, LiveChargeSummary
from wardledger.streaming.feeds import Feed
from wardledger.streaming.report import LiveReport
from wardledger.streaming.visits import ClosureChargeMatches, OpenEncounters

STREAMS = {
    "report": LiveReport,
    "charge-summary": LiveChargeSummary,
    "ledger-ingest": LedgerIngest,
    "daily-charge-totals": DailyChargeTotals,
    "encounter-category": EncounterCategories,
    "reversal-alerts": ReversalAlerts,
    "open-encounters": OpenEncounters,
    "closure-charge-match": ClosureChargeMatches,
}
# Module prefixes of the jobs that support case-insensitive grouping as well as filtering.
CASE_INSENSITIVE_PREFIXES = (
    "wardledger.plans.",
    "wardledger.jobs.publish.",
    "wardledger.jobs.staged.",
    "wardledger.jobs.backfill.",
    "wardledger.jobs.stored_summary.",
    "wardledger.streaming.report.",
    "wardledger.streaming.billing.",
)
PARAMETER_PARSERS = {date: date.fromisoformat, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Under ``spark-submit``, the session inherits the submitted config."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _list(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:33} {get_query_description(query)}")


def _report(args: argparse.Namespace) -> None:
    report = site_report(
        _get_session(), args.source, _resolve_settings(args), args.output, args.catalog
    )
    print(f"{report.count()} rows in {args.output}")


def _run(args: argparse.Namespace) -> None:
    query = all_queries()[args.query]
    settings = _resolve_settings(args)
    parameters = inspect.signature(query).parameters
    kwargs = dict(_parse_parameter(query, assignment) for assignment in args.set)
    if "scope" in parameters:
        kwargs["scope"] = settings.scope
    elif "service_area" in parameters:
        kwargs = vars(settings.scope) | kwargs
    elif _scope_options(args):
        raise SystemExit(
            f"{args.query} covers all dates and areas and takes no window or area"
        )
    if "output" in parameters:
        kwargs["output"] = args.output
    warehouse = _warehouse(args, settings, query)
    result = query(warehouse.spark, warehouse, **kwargs)
    if args.output and "output" not in parameters:
        result = store(result, warehouse.output_folder(args.output, args.query))
    result.show(args.show, truncate=40)


def _backfill(args: argparse.Namespace) -> None:
    backfill = Backfill(
        _warehouse(args, _resolve_settings(args), Backfill), args.output
    )
    rerun_slices = [
        ReportSlice(area, date.fromisoformat(f"{month}-01"))
        for area, month in args.again
    ]
    slices = rerun_slices or backfill.missing_slices()
    backfill.write(slices)
    print(f"{len(slices)} slices written to {args.output}")


def _follow(args: argparse.Namespace) -> None:
    job_class = STREAMS[args.stream]
    if len(args.feeds) != len(job_class.feed_tables):
        raise SystemExit(
            f"{args.stream} needs a feed for each of: {', '.join(job_class.feed_tables)}"
        )
    settings = _resolve_settings(args)
    warehouse = _warehouse(args, settings, job_class)
    kwargs = (
        {"scope": settings.scope}
        if "scope" in inspect.signature(job_class).parameters
        else {}
    )
    job = job_class(warehouse.spark, warehouse, args.output, **kwargs)
    job.start(
        *map(Feed, job_class.feed_tables, args.feeds), every=args.every
    ).awaitTermination()


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _resolve_settings(args: argparse.Namespace) -> SiteSettings:
    """Load the settings file, if given, and apply command-line overrides."""
    settings = (
        SiteSettings.read(_get_session(), args.settings)
        if args.settings
        else SiteSettings()
    )
    rules = (
        replace(settings.rules, case_blind=True) if args.case_blind else settings.rules
    )
    return replace(
        settings, rules=rules, scope=replace(settings.scope, **_scope_options(args))
    )


def _scope_options(args: argparse.Namespace) -> dict[str, object]:
    options = {name: getattr(args, name, None) for name in vars(DEFAULT_SCOPE)}
    return {name: value for name, value in options.items() if value is not None}


def _warehouse(
    args: argparse.Namespace, settings: SiteSettings, job: Callable
) -> Warehouse:
    if settings.rules.case_blind and not f"{job.__module__}.{job.__name__}".startswith(
        CASE_INSENSITIVE_PREFIXES
    ):
        raise SystemExit(
            f"{job.__name__} groups by the exact text and cannot be case-blind"
        )
    return settings.open(_get_session(), args.source, args.catalog)


def _parse_parameter(query: Query, assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, converting the value to the parameter's annotated type."""
    name, _, raw_value = assignment.partition("=")
    parameter_types = {
        parameter.name: (get_args(parameter.annotation) or [parameter.annotation])[0]
        for parameter in inspect.signature(query, eval_str=True).parameters.values()
        if parameter.name not in ("spark", "source", "scope", "output")
    }
    if name not in parameter_types:
        raise SystemExit(
            f"{query.__name__} has no parameter {name}; it has {list(parameter_types)}"
        )
    return name, PARAMETER_PARSERS.get(parameter_types[name], str)(raw_value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardledger", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    list_parser = subparsers.add_parser(
        "list", help="list the queries with their purposes"
    )
    list_parser.set_defaults(command=_list)

    report_parser = subparsers.add_parser(
        "report", help="write the encounter and charge report"
    )
    _add_source_arguments(report_parser)
    report_parser.add_argument("output", help="folder that the report replaces")
    _add_scope_arguments(report_parser)
    report_parser.set_defaults(command=_report)

    run_parser = subparsers.add_parser("run", help="run any query by name")
    run_parser.add_argument("query", choices=all_queries(), metavar="query")
    _add_source_arguments(run_parser)
    run_parser.add_argument(
        "--output", help="folder for the result, or for the tables that the job keeps"
    )
    run_parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    _add_scope_arguments(run_parser)
    run_parser.set_defaults(command=_run)

    backfill_parser = subparsers.add_parser(
        "backfill", help="write the report for every area and month"
    )
    _add_source_arguments(backfill_parser)
    backfill_parser.add_argument(
        "output", help="folder whose missing slices are written"
    )
    backfill_parser.add_argument(
        "--again",
        nargs=2,
        action="append",
        default=[],
        metavar=("AREA", "YYYY-MM"),
        help="replace this slice instead",
    )
    backfill_parser.set_defaults(command=_backfill)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a table current from arriving files"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    _add_source_arguments(follow_parser)
    follow_parser.add_argument("output", help="folder for the table and the checkpoint")
    follow_parser.add_argument(
        "feeds", nargs="+", help="folders in which Parquet files arrive"
    )
    follow_parser.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )
    _add_scope_arguments(follow_parser)
    follow_parser.set_defaults(command=_follow)
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "source", help="folder with the warehouse tables as NAME.parquet"
    )
    parser.add_argument(
        "--catalog", action="store_true", help="the source is a catalog database"
    )
    parser.add_argument(
        "--settings", metavar="FILE", help="the site's names and values, as TOML"
    )
    parser.add_argument(
        "--case-blind", action="store_true", help="ignore case in category text"
    )


def _add_scope_arguments(parser: argparse.ArgumentParser) -> None:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    parser.add_argument("--start", help="first day", **date_kwargs)
    parser.add_argument("--end", help="last day, included", **date_kwargs)
    parser.add_argument("--service-area")
