"""Command-line interface for running reports, batch jobs and streams."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallymill.catalog import QUERIES, REPORTS, STREAM_JOBS
from tallymill.plans.metrics.requests import RequestError
from tallymill.plans.scope import Scope
from tallymill.session import build_session
from tallymill.sources.inputs import SchemaError
from tallymill.sources.stored import StoredTable, TableSpec
from tallymill.streaming.job import MAX_BATCH_BYTES


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using `spark` if provided and building a session otherwise."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        options.handler(spark or build_session(options.master), options)
    except (FileNotFoundError, RequestError, SchemaError) as error:
        parser.exit(1, f"error: {error}\n")


def _run_query(spark: SparkSession, options: Namespace) -> None:
    query = QUERIES[options.name]
    kwargs = _get_parameter_values(query, options)
    if query not in REPORTS:
        result = query(spark, options.input, options.output, **kwargs)
    elif options.output:
        result = _stored(
            query(spark, options.input, **kwargs), options.name, options.output
        )
    else:
        result = query(spark, options.input, **kwargs)
    result.show(options.rows, truncate=False)


def _stored(report: DataFrame, name: str, output_dir: str) -> DataFrame:
    schema = ", ".join(f"{column} {data_type}" for column, data_type in report.dtypes)
    table = TableSpec(name, schema).at(report.sparkSession, output_dir)
    table.replace(report)
    return table.read()


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    job = STREAM_JOBS[options.name](spark, options.input, options.output)
    job.run(
        options.inbox, None if options.once else options.every, options.max_batch_bytes
    )
    job.result().show(options.rows, truncate=False)


def _show_table(spark: SparkSession, options: Namespace) -> None:
    StoredTable.open(spark, options.table).read().show(options.rows)


def _list_folders(spark: SparkSession, options: Namespace) -> None:
    table = StoredTable.open(spark, options.table)
    for folder in table.unused_folders() if options.unused else table.folders():
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallymill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run = commands.add_parser(
        "run", help="run a report or job, or replay a log through a stream"
    )
    run.set_defaults(handler=_run_query)
    query_parsers = run.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in QUERIES.items():
        doc_sources = [
            query,
            *(
                Scope
                for param in _get_configurable_parameters(query)
                if param.annotation is Scope
            ),
        ]
        description = "\n\n".join(map(inspect.getdoc, doc_sources))
        query_parser = query_parsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_query_arguments(query_parser, query)

    follow = commands.add_parser(
        "follow", help="keep a table up to date from an inbox folder"
    )
    follow.set_defaults(handler=_run_stream)
    follow.add_argument(
        "name", choices=STREAM_JOBS, help="the table to keep up to date"
    )
    follow.add_argument(
        "--inbox", required=True, help="folder in which the log's files appear"
    )
    follow.add_argument(
        "--input", required=True, help="folder with the other input tables"
    )
    follow.add_argument(
        "--output", required=True, help="folder for the table and its checkpoint"
    )
    follow.add_argument("--every", default="1 minute", help="default: %(default)s")
    follow.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    follow.add_argument(
        "--max-batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="default: %(default)s",
    )
    _add_rows_argument(follow)

    show = commands.add_parser("show", help="print the first rows of a stored table")
    show.set_defaults(handler=_show_table)
    show.add_argument("table", help="path of the table")
    _add_rows_argument(show)

    folders = commands.add_parser(
        "folders", help="list the folders that make up a stored table"
    )
    folders.set_defaults(handler=_list_folders)
    folders.add_argument("table", help="path of the table")
    folders.add_argument(
        "--unused", action="store_true", help="list the superseded ones instead"
    )
    return parser


def _add_query_arguments(parser: ArgumentParser, query: Callable) -> None:
    parser.add_argument("--input", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", required=query not in REPORTS, help="folder to write to"
    )
    _add_rows_argument(parser)
    _add_parameter_options(parser, query)


def _add_parameter_options(parser: ArgumentParser, func: Callable) -> None:
    for param in _get_configurable_parameters(func):
        if param.annotation is Scope:
            _add_parameter_options(parser, Scope)
            continue
        param_type, *_ = get_args(param.annotation) or [param.annotation]
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=date.fromisoformat if param_type is date else param_type,
            default=param.default,
            help="default: %(default)s",
        )


def _add_rows_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print; default: %(default)s"
    )


def _get_parameter_values(func: Callable, options: Namespace) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        if param.annotation is Scope:
            return Scope(**_get_parameter_values(Scope, options))
        return getattr(options, param.name)

    return {
        param.name: resolve_value(param) for param in _get_configurable_parameters(func)
    }


def _get_configurable_parameters(func: Callable) -> list[inspect.Parameter]:
    """Return a query's keyword-only parameters, or the `Scope` fields, to expose as CLI options."""
    parameters = inspect.signature(func).parameters.values()
    return [
        param
        for param in parameters
        if param.kind is param.KEYWORD_ONLY or func is Scope
    ]
