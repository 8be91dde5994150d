"""Tests for the Parquet and JDBC stores and the shared workspace folder."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id, upper

from courseloom import workspace
from courseloom.sources.appending import append_if_absent
from courseloom.sources.jdbc import open_database
from courseloom.sources.json_files import read_document_files, read_document_lines
from courseloom.sources.store import ParquetStore
from tests.builders import InMemoryCatalog, documents, collect_sorted_rows, table


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    store = ParquetStore(
        spark, str(tmp_path), base=InMemoryCatalog(spark, level=[(1, "a")])
    )
    store.create(["level"])
    failing_df = store.read("level").withColumn("level_name", raise_error("broken"))
    with pytest.raises((PySparkException, Py4JJavaError), match="broken"):
        store.replace("level", failing_df)
    assert collect_sorted_rows(store.read("level")) == [(1, "a")]

    store.replace(
        "level", store.read("level").withColumn("level_name", upper("level_name"))
    )
    assert collect_sorted_rows(store.read("level")) == [(1, "A")]


def test_read_for_years_returns_links_with_matching_or_unknown_year(spark, tmp_path):
    offerings = [(1, 5, 2022, 0), (2, 5, 2023, 0)]
    base = InMemoryCatalog(
        spark, course_year=offerings, course_holder=[(1, 7), (2, 7), (404, 7)]
    )
    store = ParquetStore(spark, str(tmp_path), base)
    store.create(["course_holder"])
    assert collect_sorted_rows(store.read_for_years("course_holder", 2023)) == [
        (2, 7),
        (404, 7),
    ]

    store.replace("course_holder", store.read("course_holder"))
    assert collect_sorted_rows(store.read_for_years("course_holder", 2023)) == [
        (2, 7),
        (404, 7),
    ]


def test_rewritten_year_partition_accepts_appends(spark, tmp_path):
    base = InMemoryCatalog(
        spark, course_year=[(1, 5, 2022, 0), (2, 5, 2023, 0), (3, 5, None, 0)]
    )
    store = ParquetStore(spark, str(tmp_path), base)
    store.create(["course_year"])
    affected_df = store.read("course_year").filter("course_year_id > 1")
    store.rewrite("course_year", lambda df: df.limit(0), affected_df)
    assert collect_sorted_rows(store.read("course_year")) == [(1, 5, 2022, 0)]

    store.append("course_year", base.read("course_year"))
    assert collect_sorted_rows(store.read("course_year"), "course_year_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="has no table course"):
        ParquetStore(spark, str(tmp_path)).read("course")


def test_append_if_absent_keeps_in_batch_duplicates_and_matches_null_keys(
    spark, tmp_path
):
    path = tmp_path / "table"
    first_batch = table(spark, "k int, v string", [(1, "a"), (None, "b")])
    second_batch = table(
        spark, "k int, v string", [(1, "c"), (None, "d"), (2, "e"), (2, "e")]
    )
    assert [
        append_if_absent(batch, str(path), ["k"])
        for batch in (first_batch, second_batch)
    ] == [2, 2]

    files_before = sorted(path.iterdir())
    assert append_if_absent(second_batch, str(path), ["k"]) == 0
    assert sorted(path.iterdir()) == files_before
    assert collect_sorted_rows(spark.read.parquet(str(path))) == [
        (None, "b"),
        (1, "a"),
        (2, "e"),
        (2, "e"),
    ]


def test_lines_are_numbered_across_files_and_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": 40})
    (tmp_path / "b.jsonl").write_text("".join(f"{n}\n" for n in range(31, 101)))
    (tmp_path / "a.jsonl").write_text("".join(f"{n}\n" for n in range(1, 31)))
    lines_df = read_document_lines(spark, str(tmp_path), 2023)
    assert collect_sorted_rows(lines_df, "doc_seq", "doc") == [
        (n, str(n)) for n in range(1, 101)
    ]


@pytest.fixture
def database(spark):
    with open_database(spark) as store:
        store.create()
        yield store


def test_database_round_trips_edge_case_values(spark, database):
    courses = [
        (-(2**63), "P", "😀" * 100, Decimal("-99.9")),
        (0, "P ", "ć ", None),
        (2**63 - 1, "p", None, Decimal("0.5")),
    ]
    database.append("course", InMemoryCatalog(spark, course=courses).read("course"))
    database.create()
    assert collect_sorted_rows(database.read("course")) == courses


def test_database_deduplicates_rows_from_task_retries(spark, database):
    database.append(
        "level", InMemoryCatalog(spark, level=[(1, "a"), (1, "a")]).read("level")
    )
    assert collect_sorted_rows(database.read("level")) == [(1, "a")]


def test_database_rejects_entire_batch_on_foreign_key_violation(spark, database):
    catalog = InMemoryCatalog(
        spark, programme=[(1, "a", None, None, None), (2, "b", None, None, 404)]
    )
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.append("programme", catalog.read("programme"))
    assert database.read("programme").collect() == []


def test_database_reads_only_requested_years_and_max_id(spark, database):
    catalog = InMemoryCatalog(
        spark,
        academic_year=[(2022,), (2023,)],
        staff=[(7, None, None, None, None)],
        course_year=[(1, None, 2022, 0), (2, None, 2023, 0), (3, None, None, 0)],
        course_holder=[(1, 7), (2, 7), (3, 7)],
    )
    for name in catalog.rows:
        database.append(name, catalog.read(name))
    assert collect_sorted_rows(database.read_for_years("course_year", 2023, 2024)) == [
        (2, None, 2023, 0)
    ]
    assert collect_sorted_rows(database.read_for_years("course_holder", 2022)) == [
        (1, 7)
    ]
    assert collect_sorted_rows(database.read_for_years("course_holder", 2030)) == []
    assert collect_sorted_rows(
        database.read_largest("course_holder", "course_year_id")
    ) == [(3,)]


def test_database_inserts_large_batch_by_key_range(spark, database):
    levels = [(n * n - 50, str(n)) for n in range(40)]
    database.rows_per_move = 10
    database.append(
        "level", InMemoryCatalog(spark, level=levels + levels[:5]).read("level")
    )
    assert collect_sorted_rows(database.read("level")) == levels


def test_database_read_prunes_columns_and_pushes_down_filters(spark, database, capsys):
    database.append(
        "course", InMemoryCatalog(spark, course=[(1, "a", "b", None)]).read("course")
    )
    database.read("course").filter("ects > 1").select("course_id").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<course_id:bigint>" in plan
        and "*GreaterThan(ects,1.0)" in plan
    )
    assert "parquet" not in plan


def test_temporary_database_clears_durability_property(spark):
    with open_database(spark) as database:
        database.create()
    assert spark._jvm.System.getProperty("derby.system.durability") is None


def test_small_files_are_packed_into_one_partition_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(100 * cores):
        (tmp_path / f"{i}.json").write_text("{}")
    documents_df = read_document_files(spark, str(tmp_path), 2023)
    rows = collect_sorted_rows(documents_df.select("doc_seq", spark_partition_id()))
    assert [doc_seq for doc_seq, _ in rows] == list(range(1, 100 * cores + 1))
    assert len({partition_id for _, partition_id in rows}) == cores


def test_cluster_never_falls_back_to_local_storage():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="all executors"):
        workspace.get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="all executors"), open_database(
        cluster_session
    ):
        pass
