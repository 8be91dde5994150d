"""Tests for the CLI, run in-process against the shared Spark session."""

import json
import shutil

import pytest

from courseloom.cli import main
from courseloom.registry import JOBS
from courseloom.schema import TABLE_NAMES
from courseloom.sources.store import ParquetStore
from tests.builders import (
    TWO_PROGRAMMES,
    catalog,
    course,
    documents,
    make_programme,
    make_semester,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_load_then_report_and_query(tmp_path, capsys):
    input_dir = tmp_path / "files"
    store = str(tmp_path / "store")
    input_dir.mkdir()
    (input_dir / "catalogue.json").write_text(json.dumps(TWO_PROGRAMMES))
    main(["validate", "--files", str(input_dir)])
    assert "|catalogue.json|true " in capsys.readouterr().out
    main(["load", "--files", str(input_dir), "--year", "2030", "--store", store])
    assert "|semester_course|7 " in capsys.readouterr().out

    report_args = [
        "report",
        "programme_curriculum",
        "--year",
        "2030",
        "--acronym",
        "D-M",
    ]
    main([*report_args, "--store", store])
    assert "|Programiranje|" in capsys.readouterr().out
    main([*report_args, "--files", str(input_dir)])
    assert "|Programiranje I|" in capsys.readouterr().out

    main(
        [
            "sql",
            "SELECT first_name FROM staff WHERE staff_id = ?",
            "8",
            "--store",
            store,
        ]
    )
    assert "Šime" in capsys.readouterr().out


def test_export_and_load_round_trip(spark, loaded_store, tmp_path):
    export_dir = str(tmp_path / "export")
    copy_dir = str(tmp_path / "copy")
    main(["export", "--store", loaded_store.root, "--to", export_dir])
    partition_dir = f"{export_dir}/academic_year=2023"
    main(
        [
            "load",
            "--files",
            partition_dir,
            "--lines",
            "--year",
            "2023",
            "--store",
            copy_dir,
        ]
    )
    for name in TABLE_NAMES:
        reloaded = ParquetStore(spark, copy_dir).read(name)
        assert collect_sorted_rows(reloaded) == collect_sorted_rows(
            loaded_store.read(name)
        )


def test_correction_and_maintenance_commands_update_target_store(
    spark, loaded_store, tmp_path, capsys
):
    input_dir = tmp_path / "files"
    root = str(shutil.copytree(loaded_store.root, tmp_path / "store"))
    input_dir.mkdir()
    corrected = catalog(
        make_programme(20, make_semester(1, {"a": course(104, "Radionica")}))
    )
    (input_dir / "1.json").write_text(json.dumps(corrected))
    for command in ("upsert", "reload"):
        main([command, "--files", str(input_dir), "--year", "2023", "--store", root])
    assert "|Radionica" in capsys.readouterr().out

    store = ParquetStore(spark, root)
    store.append(
        "course_holder", spark.sql("SELECT 1 AS course_year_id, 404 AS staff_id")
    )
    store.append(
        "level", spark.sql("SELECT 505 AS level_id, 'diplomski' AS level_name")
    )
    for command, expected_output in [
        ("audit", "|404"),
        ("mend", "|removed"),
        ("merge", "|505"),
    ]:
        main([command, "--store", root])
        assert expected_output in capsys.readouterr().out
    main(["compact", "--store", root])
    row_counts = [
        store.read(name).count()
        for name in ("level", "course_holder", "semester_course")
    ]
    assert row_counts == [2, 4, 5]


def test_reports_rejection_reason_and_erases_lecturer(
    spark, loaded_store, tmp_path, capsys
):
    root = str(shutil.copytree(loaded_store.root, tmp_path / "store"))
    # The file is deliberately truncated.
    (tmp_path / "all.json").write_text('{"a": {"b": 1, "c": "d')
    main(
        [
            "load-large",
            "--file",
            f"{tmp_path}/all.json",
            "--year",
            "2024",
            "--store",
            root,
        ]
    )
    main(["rejected", "--quarantine", f"{root}/quarantine"])
    assert "The text ends inside this string." in capsys.readouterr().out

    documents(spark, TWO_PROGRAMMES).write.parquet(f"{tmp_path}/old")
    main(
        [
            "erase",
            "7",
            "--store",
            root,
            "--archive",
            f"{tmp_path}/old",
            "--to",
            f"{tmp_path}/new",
        ]
    )
    assert "|erased " in capsys.readouterr().out
    assert collect_sorted_rows(ParquetStore(spark, root).read("staff"), "staff_id") == [
        (8,)
    ]


def test_run_passes_parameters_and_writes_the_result(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["run", "top_exchange_courses", sample_dir, "top=1", "--output", output])
    assert set(collect_sorted_rows(spark.read.parquet(output), "rank_no")) == {(1,)}


def test_every_job_is_listed_with_a_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
