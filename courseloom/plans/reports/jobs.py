"""Entry points for running the standard reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from courseloom.defaults import ACRONYM, CREDITS, SURNAME, YEAR
from courseloom.operators.multisets import union_all
from courseloom.plans.documents.archive import IndexedArchive
from courseloom.plans.loading.loader import load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.reports import differences, from_documents, relational, timings
from courseloom.plans.reports.standard import ReportParameters
from courseloom.sources.snapshot import Snapshot, read_documents, read_timings
from courseloom.sources.sql import CatalogSql
from courseloom.sources.store import create_empty_store
from courseloom.workspace import make_unique_path


def report_courses_per_holder(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count the offerings that each lecturer holds in a year, in descending order."""
    return relational.courses_per_holder(Snapshot(spark, data_dir), year)


def report_holder_courses(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    surname: str = SURNAME,
    collation: str | None = None,
) -> DataFrame:
    """List the courses held in a year by each lecturer with the given surname."""
    return relational.holder_courses(
        Snapshot(spark, data_dir), year, surname, collation
    )


def report_hours_per_credit(
    spark: SparkSession, data_dir: str, year: int = YEAR, credits: float = CREDITS
) -> DataFrame:
    """Rank a year's courses with the given credit value by contact hours per credit."""
    return relational.hours_per_credit(Snapshot(spark, data_dir), year, credits)


def report_programme_curriculum(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    acronym: str = ACRONYM,
    collation: str | None = None,
) -> DataFrame:
    """List a year's courses for a programme acronym, by semester, mandatory first."""
    return relational.programme_curriculum(
        Snapshot(spark, data_dir), year, acronym, collation
    )


def report_full_curriculum(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """List every placement in a year with its course, semester, programme, module and level."""
    return relational.full_curriculum(Snapshot(spark, data_dir), year)


def catalog_to_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw documents into an empty store and return its curriculum for all years."""
    store = create_empty_store(spark)
    load_documents(read_documents(spark, data_dir), store, Quarantine.beside(store))
    return relational.full_curriculum_all_years(store)


def sql_parameterized(
    spark: SparkSession, data_dir: str, year: int = YEAR, surname: str = SURNAME
) -> DataFrame:
    """Look up a surname's offerings for a year and the previous year with one parameterised query.

    A third call binds a SQL injection string as the surname, which must be treated as a literal.
    """
    sql = CatalogSql(
        Snapshot(spark, data_dir), ["staff", "course_holder", "course_year"]
    )
    param_sets = [(year, surname), (year - 1, surname), (year, "x' OR '1'='1")]
    results = [
        sql.run(relational.HOLDINGS_BY_YEAR_AND_SURNAME_SQL, params)
        for params in param_sets
    ]
    return union_all(
        df.select(lit(call_no).alias("call_no"), "*")
        for call_no, df in enumerate(results, 1)
    )


def doc_courses_per_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lecturer's courses directly from the documents, in descending order."""
    return from_documents.courses_per_holder(read_documents(spark, data_dir))


def doc_holder_courses(
    spark: SparkSession, data_dir: str, surname: str = SURNAME
) -> DataFrame:
    """List the courses that have a holder with the given surname, directly from the documents."""
    return from_documents.holder_courses(read_documents(spark, data_dir), surname)


def doc_hours_per_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every course by contact hours per credit, directly from the documents."""
    return from_documents.hours_per_credit(read_documents(spark, data_dir))


def doc_programme_curriculum(
    spark: SparkSession, data_dir: str, acronym: str = ACRONYM
) -> DataFrame:
    """List the courses for a programme acronym, directly from the documents."""
    return from_documents.programme_curriculum(read_documents(spark, data_dir), acronym)


def indexed_programme_curriculum(
    spark: SparkSession, data_dir: str, acronym: str = ACRONYM
) -> DataFrame:
    """Archive and index the documents, then list an acronym's courses using row group pruning."""
    archive = IndexedArchive(spark, make_unique_path(spark, "archive"))
    archive.add(read_documents(spark, data_dir))
    return from_documents.programme_curriculum(archive.with_acronym(acronym), acronym)


def doc_full_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every placement by programme name and semester, directly from the documents."""
    return from_documents.full_curriculum(read_documents(spark, data_dir))


def _read_catalog_and_documents(
    spark: SparkSession, data_dir: str
) -> tuple[Snapshot, DataFrame]:
    return Snapshot(spark, data_dir), read_documents(spark, data_dir)


def diff_courses_per_holder(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """List the lecturers whose course count differs between the store and the documents."""
    return differences.courses_per_holder(
        *_read_catalog_and_documents(spark, data_dir), year
    )


def diff_holder_courses(
    spark: SparkSession, data_dir: str, year: int = YEAR, surname: str = SURNAME
) -> DataFrame:
    """List a surname's course names whose row counts differ between the store and the documents."""
    return differences.holder_courses(
        *_read_catalog_and_documents(spark, data_dir), year, surname
    )


def diff_hours_per_credit(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """List the courses whose credits or hours differ between the store and the documents."""
    return differences.hours_per_credit(
        *_read_catalog_and_documents(spark, data_dir), year
    )


def diff_programme_curriculum(
    spark: SparkSession, data_dir: str, year: int = YEAR, acronym: str = ACRONYM
) -> DataFrame:
    """List an acronym's curriculum rows that differ between the store and the documents."""
    return differences.programme_curriculum(
        *_read_catalog_and_documents(spark, data_dir), year, acronym
    )


def diff_full_curriculum(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """List a year's curriculum rows that differ between the store and the documents."""
    return differences.full_curriculum(
        *_read_catalog_and_documents(spark, data_dir), year
    )


def compare_report_forms(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    surname: str = SURNAME,
    acronym: str = ACRONYM,
    credits: float = CREDITS,
) -> DataFrame:
    """Benchmark the five reports on the tables and on the documents, and report which is faster."""
    parameters = ReportParameters(year, surname, acronym, credits)
    return timings.benchmark_reports(
        *_read_catalog_and_documents(spark, data_dir), parameters
    )


def compare_paired_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each report's latest relational and document timings, and identify the faster version."""
    pairs_df = timings.pair_latest_timings(read_timings(spark, data_dir))
    return pairs_df.withColumn("summary_line", timings.summary_line())


def weigh_report_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each report's faster version, its speedup and the confidence over all logged runs."""
    return timings.compute_timing_ratios(read_timings(spark, data_dir))


def approx_timing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latencies of each report version over all logged runs."""
    return timings.compute_quantiles(read_timings(spark, data_dir))
