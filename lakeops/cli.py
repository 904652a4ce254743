"""Run SQL, ready-made jobs, transfers and ingestions from the command line or a scheduler.

Every command shows the start of its result, or stores all of it with --output or --output-table.
The exit status is 1 if a transfer could not send every file, and 2 if a request is refused.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lakeops import plans
from lakeops.errors import LakeopsError
from lakeops.functions.keys import FORMAT_SUFFIXES
from lakeops.functions.names import DEFAULT_CATALOG, DEFAULT_SCHEMA
from lakeops.session import build_session
from lakeops.sources import transfers
from lakeops.sources.datasets import RECORD_SCHEMA
from lakeops.sources.lakehouse import Lakehouse
from lakeops.sources.object_store import ObjectStore
from lakeops.streaming.ingestion import auto_ingest
from lakeops.streaming.jobs import DEFAULT_FORMAT, IngestOptions
from lakeops.streaming.run_log import RunLog

log = logging.getLogger(__package__)

Command = Callable[[Lakehouse, argparse.Namespace], DataFrame]

# Transfer outcomes that cause a non-zero exit status.
_FAILED_TRANSFER_STATUSES = ("failed", "missing", "unsafe")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    lake = Lakehouse(build_session(), args.catalog, args.schema, root=args.root)
    if lake.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "the session has no metastore, so it will forget the tables that it makes"
        )
    try:
        result = args.command(lake, args)
        _output_result(result, lake, args)
    except LakeopsError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    finally:
        if args.command is _run:
            Lakehouse.drop_sandboxes(lake.spark)
    if args.command in (_copy, _sync, _upload):
        return int(
            not result.filter(col("outcome").isin(*_FAILED_TRANSFER_STATUSES)).isEmpty()
        )
    return 0


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the :mod:`lakeops.plans` functions whose signature starts with ``spark, sf_dir``."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (
            importlib.import_module(module_info.name) for module_info in modules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def _run(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    job = get_builtin_jobs()[args.job]
    if args.keep and "lake" in inspect.signature(job).parameters:
        return job(lake.spark, args.tables, lake=lake)
    return job(lake.spark, args.tables)


def _sql(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return lake.sql(args.text, args.values)


def _list(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return ObjectStore(lake.spark, args.store).list(args.prefix)


def _copy(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    source, target = _open_stores(lake, args)
    return transfers.copy_folder(source, "", target, "", overwrite=args.overwrite)


def _sync(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    source, target = _open_stores(lake, args)
    return transfers.sync_folder(source, "", target, "")


def _upload(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return transfers.resume_upload(
        lake.spark.read.parquet(args.tasks), *_open_stores(lake, args)
    )


def _ingest(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    ingestion = auto_ingest(
        lake,
        ObjectStore(lake.spark, args.store),
        args.run_id or args.folder.removesuffix("/"),
        args.folder,
        args.table,
        interval=args.interval,
        file_format=args.format,
        cluster_id=lake.spark.sparkContext.applicationId,
        options=IngestOptions(None if args.infer else args.columns),
    )
    return ingestion.log.runs().filter(col("job_id") == ingestion.wait().job_id)


def _status(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return RunLog(lake).runs().orderBy(desc("start_time"))


def _open_stores(
    lake: Lakehouse, args: argparse.Namespace
) -> tuple[ObjectStore, ObjectStore]:
    return ObjectStore(lake.spark, args.source), ObjectStore(lake.spark, args.target)


def _output_result(
    result: DataFrame, lake: Lakehouse, args: argparse.Namespace
) -> None:
    if args.output:
        result.write.parquet(args.output)
    elif args.output_table:
        lake.write_table(result, args.output_table)
    else:
        result.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser("lakeops", description=__doc__, **parser_kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, summary: str, **positionals: str):
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            parents=[_build_common_parser()],
            **parser_kwargs,
        )
        subparser.set_defaults(command=command)
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        return subparser

    jobs = get_builtin_jobs()
    run_parser = add_command("run", _run, "run a ready-made job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    run_parser.add_argument("tables", help="the folder of the standard tables")
    run_parser.add_argument(
        "--keep", action="store_true", help="keep its cache or other tables"
    )
    run_parser.epilog = "\n".join(
        f"{name}\n    {jobs[name].__doc__.splitlines()[0]}" for name in jobs
    )

    sql_parser = add_command("sql", _sql, "run one SQL statement", text="the statement")
    sql_parser.add_argument("values", nargs="*", help="text to bind to the ? markers")

    store_help = "a URI or path that every executor reaches"
    list_parser = add_command(
        "list", _list, "list the objects of a store", store=store_help
    )
    list_parser.add_argument(
        "prefix", nargs="?", default="", help="what the keys start with"
    )

    transfer_args = {"source": store_help, "target": store_help}
    copy_parser = add_command(
        "copy", _copy, "copy all files below a folder", **transfer_args
    )
    copy_parser.add_argument(
        "--overwrite", action="store_true", help="replace files that exist"
    )
    add_command(
        "sync", _sync, "send the new and changed files below a folder", **transfer_args
    )
    tasks_help = "a Parquet list of upload_id, local_path and object_key"
    add_command(
        "upload",
        _upload,
        "upload listed files, or finish such an upload",
        tasks=tasks_help,
        **transfer_args,
    )

    ingest_args = {
        "store": store_help,
        "folder": "the folder in that store",
        "table": "the target table",
    }
    ingest_parser = add_command(
        "ingest", _ingest, "load the new files of a folder into a table", **ingest_args
    )
    ingest_parser.add_argument(
        "--format", choices=FORMAT_SUFFIXES, default=DEFAULT_FORMAT
    )
    ingest_parser.add_argument(
        "--columns", default=RECORD_SCHEMA, help="the declared schema, as DDL"
    )
    ingest_parser.add_argument(
        "--infer", action="store_true", help="infer the columns of JSON instead"
    )
    ingest_parser.add_argument(
        "--interval", help='keep running and look this often, as in "30 seconds"'
    )
    ingest_parser.add_argument("--run-id", help="the worker run that drops the files")
    add_command("status", _status, "report on every start of every ingestion")
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--catalog", default=DEFAULT_CATALOG, help="the default catalog"
    )
    parser.add_argument("--schema", default=DEFAULT_SCHEMA, help="the default schema")
    parser.add_argument(
        "--root", help="where new schemas and the progress of jobs are kept"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    output_group.add_argument(
        "--output-table", help="overwrite this table with the result"
    )
    return parser
