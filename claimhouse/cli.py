"""Command-line interface. Run ``python -m claimhouse --help`` for usage."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import get_type_hints

from claimhouse.catalog import PACKAGES, get_all_queries, get_package_queries
from claimhouse.model.rules import Rules
from claimhouse.plans.publish import publish_dashboard
from claimhouse.plans.rebuild import CHECKS_KEY, WarehouseLoad
from claimhouse.plans.refresh import refresh_warehouse
from claimhouse.quality.control_totals import summarize_warehouse_tables
from claimhouse.reports import dashboard
from claimhouse.runtime.session import build_session
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.views import register_catalog_views, register_temporary_views
from claimhouse.streaming.landing import STREAM_JOBS, build_landing_job


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("claimhouse").setLevel(logging.INFO)
    arguments.command(arguments)


def _rebuild(arguments: Arguments) -> None:
    """Build the star schema from the sources, or resume an interrupted load."""
    rules = Rules(
        arguments.unique_keys, not arguments.prefer_known_times, arguments.time_format
    )
    sources = _read_sources(arguments)
    warehouse = _open_namespace(arguments.warehouse)
    load = WarehouseLoad(
        sources, warehouse, rules, arguments.refreshable, arguments.database
    )
    print(json.dumps(load.run(), indent=2))


def _refresh(arguments: Arguments) -> None:
    """Merge a delivery into an existing warehouse exactly once."""
    applied = refresh_warehouse(
        _open_namespace(arguments.warehouse),
        _read_sources(arguments),
        arguments.delivery_id,
        built_from=arguments.built_from
        and _build_reader(arguments)(arguments.built_from),
        database=arguments.database,
    )
    print(
        "Delivery applied."
        if applied
        else "Delivery was applied before; nothing changed."
    )


def _dashboard(arguments: Arguments) -> None:
    """Publish the six dashboard reports from an existing warehouse."""
    limits = arguments.payers_by_claims, arguments.payers_by_paid
    results = _open_namespace(arguments.results)
    for name in publish_dashboard(
        _open_namespace(arguments.warehouse), results, arguments.year, *limits
    ):
        print(f"Published {name}.")


def _stream(arguments: Arguments) -> None:
    """Process the source files that have arrived since the job last ran."""
    target = _open_namespace(arguments.namespace)
    job = build_landing_job(
        arguments.job, arguments.landing, target, arguments.files_per_batch
    )
    if arguments.interval:
        job.start(arguments.interval).awaitTermination()
    else:
        job.drain()


def _compact(arguments: Arguments) -> None:
    """Compact pending upserts into the stored tables to speed up reads."""
    namespace = _open_namespace(arguments.namespace)
    for name in namespace.tables():
        namespace.compact(name)


def _show(arguments: Arguments) -> None:
    """Show a summary of the stored tables, or one table's schema and first rows."""
    namespace = _open_namespace(arguments.namespace)
    if arguments.table:
        table = namespace.read(arguments.table)
        table.printSchema()
        table.show(arguments.rows)
        return
    if namespace.tables():
        summarize_warehouse_tables(namespace).show(
            len(namespace.tables()), truncate=False
        )
    state = {
        "checks": namespace.note(CHECKS_KEY),
        "unused_folders": namespace.unused_folders(),
    }
    print(json.dumps(state, indent=2))


def _unused(arguments: Arguments) -> None:
    """Print the directories of replaced, dropped and partially written tables, one per line."""
    for folder in _open_namespace(arguments.namespace).unused_folders():
        print(folder)


def _sql(arguments: Arguments) -> None:
    """Run a Spark SQL query over the stored tables."""
    namespace = _open_namespace(arguments.namespace)
    register_temporary_views(namespace)
    try:
        namespace.spark.sql(arguments.query).show(arguments.rows, truncate=False)
    finally:
        for name in namespace.tables():
            namespace.spark.catalog.dropTempView(name)


def _register(arguments: Arguments) -> None:
    """Register the stored tables as views in a catalog database for BI tools and other jobs."""
    register_catalog_views(_open_namespace(arguments.namespace), arguments.database)


def _run(arguments: Arguments) -> None:
    """Run a built-in query on a directory of source tables."""
    query = get_all_queries()[arguments.query]
    parameters = dict(_parse_parameter(query, setting) for setting in arguments.set)
    result = query(build_session(), arguments.folder, **parameters)
    if arguments.into:
        result = _open_namespace(arguments.into).replace(arguments.query, result)
    result.show(arguments.rows, truncate=40)


def _list(_arguments: Arguments) -> None:
    """List the built-in queries."""
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name:32} {inspect.getdoc(query).splitlines()[0]}")


def _parse_parameter(query: Callable[..., object], setting: str) -> tuple[str, object]:
    """Parse ``name=value`` as one of the query's optional parameters."""
    name, _, raw_value = setting.partition("=")
    optional_params = list(inspect.signature(query).parameters)[2:]
    if name not in optional_params:
        raise SystemExit(
            f"{query.__name__} has no parameter {name}; it has {optional_params}"
        )
    converters = {int: int, float: float, date: date.fromisoformat}
    return name, converters.get(get_type_hints(query)[name], str)(raw_value)


def _open_namespace(location: str) -> Namespace:
    return Namespace(build_session(), location)


def _read_sources(arguments: Arguments) -> Delivery:
    return _build_reader(arguments)(arguments.sources, arguments.suffix)


def _build_reader(arguments: Arguments) -> Callable[..., Delivery]:
    reader = Delivery.from_catalog if arguments.catalog else Delivery.from_folder
    return partial(reader, build_session())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="claimhouse", description="A hospital-claims warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *positional: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    rebuild = add_command("rebuild", _rebuild, "sources", "warehouse")
    rebuild.add_argument(
        "--refreshable", action="store_true", help="keep what refresh needs"
    )
    rebuild.add_argument(
        "--unique-keys", action="store_true", help="one row per dimension id"
    )
    rebuild.add_argument(
        "--prefer-known-times", action="store_true", help="null is the oldest"
    )
    rebuild.add_argument(
        "--time-format", action="append", default=[], help="besides ISO 8601"
    )

    refresh = add_command("refresh", _refresh, "sources", "warehouse")
    refresh.add_argument("--delivery-id", help="by default, a fingerprint of the rows")
    refresh.add_argument(
        "--built-from", help="the base sources, if the load was not refreshable"
    )
    for load_parser in (rebuild, refresh):
        load_parser.add_argument(
            "--database", help="publish the six tables in this catalog database"
        )
        load_parser.add_argument(
            "--catalog", action="store_true", help="sources names a database"
        )
        load_parser.add_argument(
            "--suffix", default="", help="ending of the source tables' names"
        )

    publish = add_command("dashboard", _dashboard, "warehouse", "results")
    publish.add_argument("--year", type=int, default=dashboard.DEFAULT_YEAR)
    publish.add_argument(
        "--payers-by-claims", type=int, default=dashboard.TOP_PAYERS_BY_CLAIMS
    )
    publish.add_argument(
        "--payers-by-paid", type=int, default=dashboard.TOP_PAYERS_BY_PAID
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("landing")
    stream.add_argument("namespace")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="keep running, looking this often: '1 minute'"
    )

    add_command("compact", _compact, "namespace")
    add_command("unused", _unused, "namespace")
    add_command("register", _register, "namespace", "database")
    show = add_command("show", _show, "namespace")
    show.add_argument("table", nargs="?")
    sql = add_command("sql", _sql, "namespace", "query")

    add_command("list", _list)
    run = add_command("run", _run)
    run.add_argument("query", choices=get_all_queries(), metavar="query")
    run.add_argument("folder")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--into", metavar="NAMESPACE", help="store the whole result there")
    for display_parser in (show, sql, run):
        display_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser
