"""Entry points for the jobs that load documents from a data folder.

The data folder is read-only. Each job loads into a new store in the shared folder: either an
empty store or a working copy of the snapshot that is stored alongside the documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from courseloom import defaults
from courseloom.functions.arrays import map_of
from courseloom.operators.joins import lookup_id_or_fail, aggregate_for_skew_join
from courseloom.operators.multisets import union_all
from courseloom.plans import views
from courseloom.plans.documents.flatten import DOCUMENT_KEY
from courseloom.plans.loading import lookups
from courseloom.plans.loading.files import (
    with_added_row_counts,
    load_folder,
    load_programme_lines,
    split_documents,
)
from courseloom.plans.loading.integrity import TableDelta
from courseloom.plans.loading.loader import LoadRun, dry_run, load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.loading.staging import stage_documents
from courseloom.plans.quality.stored import count_rows_per_year
from courseloom.plans.views import (
    OFFERING_KEY,
    PLACEMENT_KEY,
    SEMESTER_KEY,
    TAUGHT_SEMESTER_KEY,
)
from courseloom.schema import TABLE_NAMES, TABLES
from courseloom.sources.existing_database import ExistingDatabase
from courseloom.sources.filesystem import scratch_folder
from courseloom.sources.jdbc import open_database
from courseloom.sources.json_files import write_document_files
from courseloom.sources.snapshot import Snapshot, read_documents
from courseloom.sources.sql import CROATIAN_NAMES
from courseloom.sources.store import (
    ParquetStore,
    create_empty_store,
    count_table_rows,
    create_working_copy,
)
from courseloom.workspace import background, make_unique_path, materialize


def _load(
    documents: DataFrame,
    store: ParquetStore,
    tables: Sequence[str] = TABLE_NAMES,
    staging_folder: str | None = None,
) -> dict[str, TableDelta]:
    quarantine = Quarantine.beside(store)
    return load_documents(
        documents, store, quarantine, tables, staging_folder=staging_folder
    )


def _load_table(
    spark: SparkSession, data_dir: str, table: str, *parents: str
) -> DataFrame:
    """Load a table and the given parent tables into a working copy, and return its new rows."""
    deltas = _load(
        read_documents(spark, data_dir),
        create_working_copy(spark, data_dir),
        [*parents, table],
    )
    return deltas[table].rows


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents incrementally, and return each table's row counts before and after."""
    store = create_working_copy(spark, data_dir)
    deltas = _load(read_documents(spark, data_dir), store)
    initial_counts = map_of(store.created_with)
    added_counts = map_of({name: delta.count for name, delta in deltas.items()})
    return count_table_rows(store).select(
        "table_name",
        initial_counts[col("table_name")].cast("bigint").alias("rows_before"),
        added_counts[col("table_name")].cast("bigint").alias("rows_added"),
        col("row_count").alias("rows_after"),
    )


def load_catalog_from_files(
    spark: SparkSession, data_dir: str, year: int = defaults.YEAR
) -> DataFrame:
    """Write one year's documents to files, and run an initial load from that folder."""
    input_path = make_unique_path(spark, "files")
    store_path = make_unique_path(spark, "store")
    write_document_files(
        views.filter_by_year(read_documents(spark, data_dir), year), input_path
    )
    load_folder(spark, input_path, year, store_path)
    return count_table_rows(ParquetStore(spark, store_path))


def load_catalog_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into one line per programme, load the lines, and return placements."""
    documents = read_documents(spark, data_dir)
    store = create_empty_store(spark)
    lines_path = make_unique_path(spark, "programme-lines")
    split_documents(documents, lines_path, Quarantine.beside(store))
    load_programme_lines(spark, lines_path, store.root)

    hours = store.read("course_hours")
    holders = store.read("course_holder")
    aggregations = {
        "total_hours": F.sum("contact_hours"),
        "holder_count": count("staff_id"),
    }
    hours_and_holders = hours.unionByName(holders, allowMissingColumns=True)
    offering_totals = aggregate_for_skew_join(
        hours_and_holders, ["course_year_id"], **aggregations
    )
    placements = views.get_curriculum(store).join(
        offering_totals, "course_year_id", "left"
    )
    detail_columns = [
        "mandatory",
        "level_name",
        "course_name",
        "ects",
        "erasmus_students",
    ]
    return placements.select(*PLACEMENT_KEY, *detail_columns, *aggregations).fillna(
        0, list(aggregations)
    )


def load_catalog_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in strict mode, and return each document's rejection reason or added row counts."""
    documents = read_documents(spark, data_dir)
    store = create_working_copy(spark, data_dir)
    quarantine = Quarantine.beside(store)
    deltas = load_documents(documents, store, quarantine, strict=True)
    statuses = documents.select(*DOCUMENT_KEY).join(
        quarantine.documents(), list(DOCUMENT_KEY), "left"
    )
    outcome = coalesce("rejection", lit("loaded")).alias("outcome")
    return with_added_row_counts(
        statuses.select("doc_seq", "academic_year", outcome),
        deltas,
        programme_rows="programme",
        course_rows="course",
        offering_rows="course_year",
        hour_rows="course_hours",
        holder_rows="course_holder",
        placement_rows="semester_course",
    )


def load_catalog_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a recovery: stop before ``course_holder``, resume, and rerun to check idempotency.

    Each restart reuses the tables and staged documents written by the previous runs.
    Returns the resulting row counts for each year's offerings.
    """
    documents = read_documents(spark, data_dir)
    store = create_working_copy(spark, data_dir)
    with scratch_folder(spark, "staging") as staging_folder:
        _load(
            documents,
            store,
            TABLE_NAMES[: TABLE_NAMES.index("course_holder")],
            staging_folder,
        )
        _load(documents, store, TABLE_NAMES, staging_folder)
        rerun_deltas = _load(documents, store, TABLE_NAMES, staging_folder)
    changed_tables = [name for name, delta in rerun_deltas.items() if delta.count]
    if changed_tables:
        raise RuntimeError(f"A repeated load added rows to {changed_tables}.")
    return count_rows_per_year(store)


def load_catalog_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load all documents into a database with key constraints, and read its offerings back."""
    quarantine = Quarantine(spark, make_unique_path(spark, "quarantine"))
    with open_database(spark, url) as database:
        load_documents(read_documents(spark, data_dir), database, quarantine)
        columns = [*OFFERING_KEY, "course_name", "ects", "erasmus_students"]
        return materialize(
            views.get_offered_courses(database).select(columns), "offerings"
        )


def load_database_assigned_ids(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Set up a database with Croatian identifiers and generated ids, and load it year by year.

    Returns each placement with its offering's hours, joined on the database's foreign keys.
    """
    documents = read_documents(spark, data_dir)
    quarantine = Quarantine(spark, make_unique_path(spark, "quarantine"))
    with open_database(spark, url) as empty_database:
        database = ExistingDatabase(spark, empty_database.url, CROATIAN_NAMES)
        database.set_up()
        for year in views.get_academic_years(documents):
            load_documents(views.filter_by_year(documents, year), database, quarantine)

        placements = views.get_curriculum(database)
        placements = placements.join(
            database.read("course_hours"), "course_year_id", "left"
        )
        detail_columns = ["type_acronym", "mandatory", "level_name", "contact_hours"]
        id_columns = ["semester_year_id", "course_year_id", "teaching_type_id"]
        return materialize(
            placements.select(*PLACEMENT_KEY, *detail_columns, *id_columns),
            "placements",
        )


def load_concurrent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per academic year concurrently, and return the generated ids.

    Covers semesters, semester-years and offerings, with the number of child rows for each id.
    """
    documents = read_documents(spark, data_dir)
    store = create_working_copy(spark, data_dir)
    with background(spark) as submit:
        for year in views.get_academic_years(documents):
            worker_store = ParquetStore(spark, store.root, Snapshot(spark, data_dir))
            submit(_load, views.filter_by_year(documents, year), worker_store)

    def summarize_new_rows(name: str, df: DataFrame, child_table: str) -> DataFrame:
        primary_key = list(TABLES[name].primary_key)
        child_counts = aggregate_for_skew_join(
            store.read(child_table), primary_key, children=count("*")
        )
        new_rows = df.join(store.base.read(name), primary_key, "anti").join(
            child_counts, primary_key, "left"
        )
        natural_key = [
            column if column in df.columns else lit(None) for column in PLACEMENT_KEY
        ]
        return new_rows.select(
            lit(name), *natural_key, *primary_key, zeroifnull("children")
        )

    summaries = (
        summarize_new_rows("semester", store.read("semester"), "semester_year"),
        summarize_new_rows(
            "semester_year", views.get_taught_semesters(store), "semester_course"
        ),
        summarize_new_rows("course_year", store.read("course_year"), "semester_course"),
    )
    return union_all(
        df.toDF("table_name", *PLACEMENT_KEY, "new_id", "child_rows")
        for df in summaries
    )


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents, rows and values that a load would quarantine, with their faculty."""
    documents = read_documents(spark, data_dir)
    quarantine = Quarantine(spark, make_unique_path(spark, "quarantine"))
    dry_run(documents, quarantine)
    errors = quarantine.faults().drop("origin")
    return documents.select("doc_seq", "faculty_code").join(errors, "doc_seq")


def load_academic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the documents' academic years, and return all years with an ``is_new`` flag."""
    store = create_working_copy(spark, data_dir)
    delta = _load(read_documents(spark, data_dir), store, ["academic_year"])[
        "academic_year"
    ]
    new_years = delta.rows.withColumn("is_new", lit(True))
    return (
        store.read("academic_year")
        .join(new_years, "academic_year", "left")
        .fillna(False)
    )


def load_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new study levels that appear anywhere in the documents."""
    return _load_table(spark, data_dir, "level").select("level_name", "level_id")


def load_teaching_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new teaching types that appear in any hours map."""
    new_rows = _load_table(spark, data_dir, "teaching_type")
    return new_rows.select("type_acronym", "type_name", "teaching_type_id")


def load_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new programmes, with their level resolved to an id."""
    return _load_table(spark, data_dir, "programme", "level").select(
        "programme_id",
        "programme_name",
        "acronym",
        "module_name",
        "level_name",
        "level_id",
    )


def load_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new semesters, including those of existing programmes."""
    return _load_table(spark, data_dir, "semester").select(*SEMESTER_KEY, "semester_id")


def load_semester_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each incoming semester to its academic year, without duplicates."""
    new_rows = _load_table(spark, data_dir, "semester_year", "semester")
    return new_rows.select(*TAUGHT_SEMESTER_KEY, "semester_year_id")


def load_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new courses, using the attributes from each course's first placement."""
    return _load_table(spark, data_dir, "course").select(TABLES["course"].columns)


def load_course_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one offering per course and year, with its number of exchange students."""
    new_rows = _load_table(spark, data_dir, "course_year")
    return new_rows.select(*OFFERING_KEY, "erasmus_students", "course_year_id")


def load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new lecturers from all holder lists, keeping the last occurrence within a year."""
    return _load_table(spark, data_dir, "staff").select(TABLES["staff"].columns)


def load_course_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each offering's hours by teaching type, taken from its first placement."""
    new_rows = _load_table(
        spark, data_dir, "course_hours", "course_year", "teaching_type"
    )
    return new_rows.select(*OFFERING_KEY, "type_acronym", "contact_hours")


def load_course_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each offering to the known lecturers listed in its first placement."""
    new_rows = _load_table(spark, data_dir, "course_holder", "course_year", "staff")
    return new_rows.select(*OFFERING_KEY, "staff_id")


def load_semester_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each placement of a course in a programme's semester, with its mandatory flag."""
    parents = ("semester", "semester_year", "course_year")
    new_rows = _load_table(spark, data_dir, "semester_course", *parents)
    return new_rows.select(*PLACEMENT_KEY, "mandatory")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to new offerings after the largest stored id, like an identity column."""
    offerings = Snapshot(spark, data_dir).read("course_year")
    return lookups.assign_new_offering_ids(read_documents(spark, data_dir), offerings)


def join_lookup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve level and semester ids, rejecting and reporting documents with a failed lookup."""
    resolved = lookups.resolve_semesters(
        read_documents(spark, data_dir),
        Snapshot(spark, data_dir),
        make_unique_path(spark, "refused"),
    )
    return resolved.select("doc_seq", *SEMESTER_KEY, "level_id", "semester_id")


def join_lookup_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve placements to stored ids, dropping unmatched rows."""
    documents = read_documents(spark, data_dir)
    resolved = lookups.resolve_placements(documents, Snapshot(spark, data_dir))
    return resolved.select(
        "doc_seq",
        "placement_no",
        "course_year_id",
        "semester_id",
        "semester_year_id",
        "mandatory",
    )


def resolve_delivered_semesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the semesters, then look up each incoming semester's id. Fails if any is unmatched."""
    store = create_working_copy(spark, data_dir)
    incoming = stage_documents(read_documents(spark, data_dir), ["semester"])
    LoadRun(store, ["semester"]).add(incoming)
    semesters = incoming.semesters.dropna(subset=SEMESTER_KEY)
    resolved = lookup_id_or_fail(
        semesters, store.read("semester"), SEMESTER_KEY, "semester_id"
    )
    return resolved.select(
        "doc_seq", "semester_seq", *TAUGHT_SEMESTER_KEY, "semester_id"
    )
