"""Command-line interface: run a task or SQL on a configured lakehouse, or a predefined query on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.lakehouse import Lakehouse, Settings
from meterlake.lakehouse.trial import tidying_up
from meterlake.queries import all_queries
from meterlake.tasks import TASKS, UsageError, parse_task, usage


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Usage and configuration errors exit with status 2 before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many rows to show (default: %(default)s)",
    )
    spark_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    spark_parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    lakehouse_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    lakehouse_parser.add_argument(
        "--config",
        default="lakehouse.toml",
        help="the settings file (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="meterlake", description="A medallion lakehouse for taxi trips."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show all tasks and queries").set_defaults(
        command=_handle_list
    )

    run_parser = subparsers.add_parser(
        "run", parents=[lakehouse_parser], help="run a task of a lakehouse"
    )
    run_parser.add_argument(
        "task", nargs="*", help="a task and its arguments, such as: Extract 2023 1 5"
    )
    run_parser.set_defaults(command=_handle_run)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[lakehouse_parser],
        help="run one SQL statement on the tables of a lakehouse",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_handle_sql)

    query_parser = subparsers.add_parser(
        "query",
        parents=[spark_parser],
        help="run a ready-made query on a folder of input tables",
    )
    query_parser.add_argument("name")
    query_parser.add_argument("data_dir")
    query_parser.set_defaults(command=_handle_query)
    return parser


def _handle_list(_: argparse.Namespace) -> None:
    _print_catalogue("Tasks", {usage(name): task for name, task in TASKS.items()})
    _print_catalogue("Queries", all_queries())


def _handle_run(options: argparse.Namespace) -> None:
    task = parse_task(options.task)
    settings = _load_settings(options)
    spark = _get_spark_session(options.task[0], options)
    with tidying_up(spark):
        if isinstance(result := task(Lakehouse(spark, settings)), DataFrame):
            _output_result(result, options)


def _handle_sql(options: argparse.Namespace) -> None:
    if not (settings := _load_settings(options)).database:
        raise UsageError("SQL needs a database in which the tables are registered")
    _output_result(
        Lakehouse(_get_spark_session("sql", options), settings).sql(options.statement),
        options,
    )


def _handle_query(options: argparse.Namespace) -> None:
    if not (query := all_queries().get(options.name)):
        raise UsageError(f"unknown query {options.name!r}; 'list' shows them all")
    spark = _get_spark_session(options.name, options)
    with tidying_up(spark):
        _output_result(query(spark, options.data_dir), options)


def _load_settings(options: argparse.Namespace) -> Settings:
    try:
        return Settings.from_file(options.config)
    except (ValueError, OSError) as error:
        raise UsageError(str(error)) from error


def _get_spark_session(job_name: str, options: argparse.Namespace) -> SparkSession:
    return (
        SparkSession.builder.appName(f"meterlake {job_name}")
        .config("spark.ui.enabled", options.web_ui)
        .getOrCreate()
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _print_catalogue(title: str, entries: dict[str, Callable]) -> None:
    print(f"{title}:")
    for name, function in entries.items():
        print(f"  {name}\n      {inspect.getdoc(function).splitlines()[0]}")
