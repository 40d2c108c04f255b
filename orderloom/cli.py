"""The command line: maintain a warehouse, look into it, or run a query on a data folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from orderloom.catalog import QUERIES
from orderloom.plans import warehouse
from orderloom.plans.retention import erase_inactive_customers
from orderloom.plans.warehouse import Warehouse
from orderloom.session import build_session


def update(options: argparse.Namespace) -> None:
    """Take in the new files of the landing folder and bring all tables up to date."""
    _run_build_job(warehouse.update, options)


def full_refresh(options: argparse.Namespace) -> None:
    """Rebuild all tables from the whole landing folder; the old ones serve until that is done."""
    _run_build_job(warehouse.full_refresh, options)


def replay(options: argparse.Namespace) -> None:
    """Release the rejected events that can be repaired, down to the daily sales."""
    _show_counts(Warehouse.open(build_session(), options.location).replay_quarantine())


def backfill(options: argparse.Namespace) -> None:
    """Merge a Parquet export of raw events into the order lines and the daily sales."""
    tables = Warehouse.open(build_session(), options.location)
    _show_counts(
        tables.backfill(tables.spark.read.parquet(options.events), options.name)
    )


def erase(options: argparse.Namespace) -> None:
    """Take inactive customers out of all tables, and list the old folders that must be deleted."""
    spark = build_session()
    _show_counts(erase_inactive_customers(spark, options.location, options.cutoff))
    for folder in warehouse.list_stale_folders(spark, options.location):
        print(f"delete to complete the erasure: {folder}")


def status(options: argparse.Namespace) -> None:
    """Show what each table holds, its rows, and the newest counts of the quality rules."""
    tables = Warehouse.open(build_session(), options.location)
    for name, description in warehouse.TABLE_DESCRIPTIONS.items():
        print(f"{name}: {description}")
    _show_counts(tables)
    order = {"update_no": False, "table_name": True, "rule_name": True}
    _show(tables.quality_counts().orderBy(*order, ascending=list(order.values())))


def sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the tables of a warehouse."""
    spark = build_session()
    Warehouse.open(spark, options.location).create_views()
    _write_or_show(spark.sql(options.statement), options.output)


def query(options: argparse.Namespace) -> None:
    """Run one query on the Parquet tables of a data folder."""
    job = QUERIES[options.name]
    arguments = {name: getattr(options, name) for name in _get_query_parameters(job)}
    _write_or_show(job(build_session(), options.data, **arguments), options.output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments``, or the process's own, ask for."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.command(options)
    except FileNotFoundError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(command=command)
        return added

    for build in (add(update), add(full_refresh)):
        build.add_argument(
            "--landing", required=True, help="the folder in which CSV files arrive"
        )
        build.add_argument(
            "--history", help="a Parquet table of raw events to start with"
        )
        build.add_argument(
            "--add-columns", action="store_true", help="accept senders' new columns"
        )
        _add_location_argument(build)
    export = add(backfill)
    export.add_argument("--events", required=True, help="the Parquet table to merge")
    export.add_argument(
        "--name", required=True, help="the name of the table for its bad rows"
    )
    _add_location_argument(export)
    _add_location_argument(add(replay))
    retention = add(erase)
    retention.add_argument(
        "--cutoff", required=True, help="erase all without an event since then"
    )
    _add_location_argument(retention)
    _add_location_argument(add(status))
    statement = add(sql)
    statement.add_argument("statement")
    _add_location_argument(statement)
    _add_output_argument(statement)

    names = add(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in QUERIES.items():
        purpose = inspect.getdoc(job).partition("\n")[0]
        named = names.add_parser(name, help=purpose, description=purpose)
        named.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        _add_output_argument(named)
        for parameter, default in _get_query_parameters(job).items():
            flag = f"--{parameter.replace('_', '-')}"
            named.add_argument(
                flag, type=type(default), default=default, help=f"default {default}"
            )
    return parser


def _add_location_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--location", required=True, help="the folder of the warehouse"
    )


def _add_output_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the whole result; else a preview"
    )


def _get_query_parameters(job: Callable) -> dict[str, str | int | float]:
    """The parameters of a query that text can express, with their defaults."""
    defaults = {
        name: value.default for name, value in inspect.signature(job).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, str | int | float)
    }


def _run_build_job(job: Callable[..., Warehouse], options: argparse.Namespace) -> None:
    arguments = options.landing, options.location, options.history, options.add_columns
    _show_counts(job(build_session(), *arguments))


def _show_counts(tables: Warehouse) -> None:
    _show(tables.row_counts().orderBy("table_name"))


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(40, truncate=40)
