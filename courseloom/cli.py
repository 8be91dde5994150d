"""Load, query and analyse university course catalogues with Spark."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from courseloom import defaults
from courseloom.plans.documents import screening
from courseloom.plans.loading.files import split_documents
from courseloom.plans.loading.large_files import load_large_files
from courseloom.plans.loading.loader import load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.maintenance import compaction, reload, repair, updates, withdrawal
from courseloom.plans.maintenance.erasure import erase_lecturers
from courseloom.plans.maintenance.export import export_documents
from courseloom.plans.quality.deliveries import assess
from courseloom.plans.quality.stored import find_broken_references
from courseloom.plans.reports import standard, timings
from courseloom.registry import JOBS
from courseloom.session import build_session
from courseloom.sources.catalog import Store
from courseloom.sources.existing_database import ExistingDatabase, Naming
from courseloom.sources.jdbc import JdbcStore
from courseloom.sources.json_files import read_document_files, read_document_lines
from courseloom.sources.snapshot import DOCUMENTS_DDL
from courseloom.sources.sql import CROATIAN_NAMES, CatalogSql
from courseloom.sources.store import ParquetStore, count_table_rows
from courseloom.streaming.documents import build_load_writer
from courseloom.streaming.inbox import run_available_now, read_inbox
from courseloom.streaming.watched_folder import FolderLoader

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]

_PARQUET_HELP = "a folder of Parquet tables"
_STORE_HELP = f"{_PARQUET_HELP}, or a jdbc: address"
_YEAR_HELP = "the calendar year in which the academic year starts"
_FILES_HELP = "a folder with one academic year's JSON files"
_LINES_HELP = "the files hold one document per line"
_COLLATION_HELP = (
    "compare names under this collation, such as hr_CI_RTRIM, and not exactly"
)


def _parse_value(text: str) -> object:
    """Parse a command-line value as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_assignment(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, _parse_value(value)


def _store(spark: SparkSession, location: str) -> Store:
    return (JdbcStore if location.startswith("jdbc:") else ParquetStore)(
        spark, location
    )


def _parse_naming(text: str) -> Naming:
    return (
        CROATIAN_NAMES
        if text == "croatian"
        else json.loads(Path(text).read_text("utf-8"))
    )


def _open_target_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    if options.existing is not None:
        return ExistingDatabase(spark, options.store, options.existing)
    return _store(spark, options.store)


def _documents(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    read_fn = read_document_lines if options.lines else read_document_files
    return read_fn(spark, options.files, options.year)


def _open_quarantine(store: Store, folder: str | None) -> Quarantine:
    if folder:
        return Quarantine(store.spark, folder)
    if not isinstance(store, ParquetStore):
        raise SystemExit("Loading into a database needs --quarantine.")
    return Quarantine.beside(store)


def _report_parameters(options: argparse.Namespace) -> standard.ReportParameters:
    return standard.ReportParameters(
        options.year,
        options.surname,
        options.acronym,
        options.credits,
        options.collation,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = _open_target_store(spark, options)
    documents_df = _documents(spark, options)
    quarantine = _open_quarantine(store, options.quarantine)
    load_documents(
        documents_df,
        store,
        quarantine,
        strict=options.strict,
        collation=options.collation,
    )
    return count_table_rows(store).orderBy("table_name")


def _load_large(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    programmes_df = load_large_files(spark, {options.year: options.file}, options.store)
    return programmes_df.orderBy("byte_offset")


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    loader = FolderLoader(spark, options.folder, options.store)
    if options.every:
        loader.start(options.every).awaitTermination()
    else:
        loader.catch_up()
    return loader.receipts()


def _list_rejected(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Quarantine(spark, options.quarantine).documents().drop("doc", "doc_sha256")


def _split(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    quarantine = Quarantine(spark, options.quarantine)
    split_documents(_documents(spark, options), options.to, quarantine)
    return screening.read_programme_lines(spark, options.to).drop("programme_json")


def _load_split(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = _open_target_store(spark, options)
    parts_df = screening.read_programme_parts(spark, options.split)
    load_documents(parts_df, store, _open_quarantine(store, options.quarantine))
    return count_table_rows(store).orderBy("table_name")


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    quality_df = assess(_documents(spark, options))
    return quality_df.drop("doc", "academic_year")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = _open_target_store(spark, options)
    with store.writing():
        store.create()
    stream_df = read_inbox(spark, options.inbox, DOCUMENTS_DDL, options.bytes_per_batch)
    run_available_now(
        build_load_writer(
            stream_df, store, _open_quarantine(store, options.quarantine)
        ),
        options.progress,
    )
    return count_table_rows(store).orderBy("table_name")


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    parameters = _report_parameters(options)
    if options.store:
        return standard.build_relational_reports(
            _store(spark, options.store), parameters
        )[options.name]()
    documents_df = _documents(spark, options)
    return standard.build_document_reports(documents_df, parameters)[
        options.name
    ]().orderBy("row_no")


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    documents_df = _documents(spark, options)
    return timings.benchmark_reports(
        _store(spark, options.store), documents_df, _report_parameters(options)
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return export_documents(_store(spark, options.store), options.to).drop("doc")


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return find_broken_references(_store(spark, options.store))


def _with_write_lock(
    change: Callable[[ParquetStore, argparse.Namespace], DataFrame],
) -> Action:
    """Wrap ``change`` in an action that blocks until it acquires the store's write lock."""

    def action(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
        store = ParquetStore(spark, options.store)
        with store.writing():
            return change(store, options)

    return action


def _maintenance_action(change: Callable[[ParquetStore], DataFrame]) -> Action:
    return _with_write_lock(lambda store, _: change(store))


@_with_write_lock
def _reload(store: ParquetStore, options: argparse.Namespace) -> DataFrame:
    return reload.replace_placements(
        _documents(store.spark, options), store, options.year
    )


@_with_write_lock
def _withdraw(store: ParquetStore, options: argparse.Namespace) -> DataFrame:
    return withdrawal.withdraw_year(store, options.year)


@_with_write_lock
def _upsert(store: ParquetStore, options: argparse.Namespace) -> DataFrame:
    merged_df = updates.upsert_courses(_documents(store.spark, options), store)
    return merged_df.filter("outcome != 'unchanged'")


def _erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = ParquetStore(spark, options.store)
    documents_df = spark.read.parquet(options.archive)
    staff_ids_df = spark.range(1).select(
        explode(lit(options.staff_ids)).alias("staff_id")
    )
    cleaned_df = erase_lecturers(store, documents_df, staff_ids_df, options.to)
    return cleaned_df.filter("outcome != 'unchanged'").drop("doc")


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return CatalogSql(_store(spark, options.store)).run(
        options.statement, options.values
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return JOBS[options.job](spark, options.data_dir, **dict(options.parameters))


def _add_file_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--files", required=True, help=_FILES_HELP)
    parser.add_argument("--lines", action="store_true", help=_LINES_HELP)


def _add_target_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help=_STORE_HELP)
    parser.add_argument(
        "--quarantine", help="folder for dirty input; by default in the store"
    )
    parser.add_argument(
        "--existing",
        type=_parse_naming,
        metavar="NAMES",
        help="the database gives out the ids, and has the names 'croatian' or those of a JSON file",
    )


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--year", type=int, default=defaults.YEAR)
    parser.add_argument("--surname", default=defaults.SURNAME)
    parser.add_argument("--acronym", default=defaults.ACRONYM)
    parser.add_argument("--credits", type=float, default=defaults.CREDITS)
    parser.add_argument("--collation", help=f"in a store, {_COLLATION_HELP}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courseloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Action, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        subparser.set_defaults(action=action)
        return subparser

    validate = add_command("validate", _validate, "count the faults of each document")
    _add_file_arguments(validate)
    validate.set_defaults(year=defaults.YEAR)

    load = add_command("load", _load, "load one academic year's JSON files")
    _add_file_arguments(load)
    _add_target_arguments(load)
    load.add_argument("--year", required=True, type=int, help=_YEAR_HELP)
    load.add_argument(
        "--strict", action="store_true", help="refuse each faulty document whole"
    )
    load.add_argument("--collation", help=_COLLATION_HELP)

    load_large = add_command(
        "load-large", _load_large, "load one JSON file of any size with many tasks"
    )
    load_large.add_argument("--file", required=True)
    load_large.add_argument("--year", required=True, type=int, help=_YEAR_HELP)
    load_large.add_argument("--store", required=True, help=_PARQUET_HELP)

    watch = add_command(
        "watch", _watch, "load each JSON file that has not been loaded yet"
    )
    watch.add_argument(
        "--folder", required=True, help="holds a folder for each academic year"
    )
    watch.add_argument("--store", required=True, help=_PARQUET_HELP)
    watch.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep watching, so often"
    )

    rejected = add_command(
        "rejected", _list_rejected, "say why and where documents were rejected"
    )
    rejected.add_argument(
        "--quarantine", required=True, help="such as <store>/quarantine"
    )

    split = add_command("split", _split, "cut large files into one line per programme")
    _add_file_arguments(split)
    split.add_argument("--year", required=True, type=int, help=_YEAR_HELP)
    split.add_argument("--to", required=True, help="a new folder")
    split.add_argument(
        "--quarantine", required=True, help="folder for the invalid files"
    )

    load_split = add_command(
        "load-split", _load_split, "load the lines that split wrote"
    )
    load_split.add_argument("--split", required=True, help="the folder of lines")
    _add_target_arguments(load_split)

    ingest = add_command("ingest", _ingest, "load what has arrived since the last run")
    _add_target_arguments(ingest)
    ingest.add_argument(
        "--inbox", required=True, help="a folder of Parquet files of documents"
    )
    ingest.add_argument(
        "--progress", required=True, help="the stream's checkpoint folder"
    )
    ingest.add_argument("--bytes-per-batch", type=int)

    report = add_command(
        "report", _report, "run a standard report over a store or over files"
    )
    report.add_argument("name", choices=standard.REPORT_NAMES)
    source_group = report.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help=_STORE_HELP)
    source_group.add_argument("--files", help=_FILES_HELP)
    report.add_argument("--lines", action="store_true", help=_LINES_HELP)
    _add_report_arguments(report)

    compare = add_command(
        "compare", _compare, "time both forms of every standard report"
    )
    compare.add_argument("--store", required=True, help=_STORE_HELP)
    _add_file_arguments(compare)
    _add_report_arguments(compare)

    export = add_command(
        "export", _export, "write a store as JSON Lines, one folder per year"
    )
    export.add_argument("--store", required=True, help=_STORE_HELP)
    export.add_argument("--to", required=True, help="a new folder")

    audit = add_command("audit", _audit, "list the references that have no parent")
    audit.add_argument("--store", required=True, help=_STORE_HELP)

    for name, operation, description in (
        (
            "merge",
            repair.merge_duplicate_keys,
            "merge the rows that are stored under several ids",
        ),
        (
            "mend",
            repair.set_aside_orphans,
            "clear or remove the references that have no parent",
        ),
        (
            "compact",
            compaction.compact,
            "rewrite the tables as few files, by year and key",
        ),
    ):
        maintenance = add_command(name, _maintenance_action(operation), description)
        maintenance.add_argument("--store", required=True, help=_PARQUET_HELP)

    for name, action, description in (
        ("reload", _reload, "make a year's stored placements match corrected files"),
        ("upsert", _upsert, "update the stored courses from a year's files"),
    ):
        correction = add_command(name, action, description)
        _add_file_arguments(correction)
        correction.add_argument("--store", required=True, help=_PARQUET_HELP)
        correction.add_argument("--year", required=True, type=int, help=_YEAR_HELP)

    withdraw = add_command(
        "withdraw", _withdraw, "remove a year with all that only it used"
    )
    withdraw.add_argument("--store", required=True, help=_PARQUET_HELP)
    withdraw.add_argument("--year", required=True, type=int, help=_YEAR_HELP)

    erase = add_command("erase", _erase, "take lecturers out of a store and an archive")
    erase.add_argument("staff_ids", nargs="+", type=int, metavar="staff_id")
    erase.add_argument("--store", required=True, help=_PARQUET_HELP)
    erase.add_argument("--archive", required=True, help="a Parquet table of documents")
    erase.add_argument(
        "--to", required=True, help="a new folder for the cleaned documents"
    )

    sql = add_command("sql", _sql, "run SQL over a store's tables")
    sql.add_argument("statement")
    sql.add_argument(
        "values", nargs="*", type=_parse_value, help="values for its ? markers"
    )
    sql.add_argument("--store", required=True, help=_STORE_HELP)

    run = add_command("run", _run, "run a job over a data folder")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "parameters", nargs="*", type=_parse_assignment, metavar="NAME=VALUE"
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    result_df = options.action(build_session(options.master), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)
