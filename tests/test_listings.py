"""Edge-case tests for listings, with hand-written expectations that supplement the reference SQL."""

import pytest
from pyspark.errors import SparkRuntimeException

from courseloom.plans.listings import delivered, timing_log
from tests.builders import (
    catalog,
    course,
    documents,
    make_programme,
    make_semester,
    collect_sorted_rows,
    table,
)


def write_course_folder(spark, folder, courses):
    document = catalog(make_programme(1, make_semester(1, courses)))
    documents(spark, document).write.parquet(f"{folder}/catalog_docs.parquet")
    return str(folder)


def test_query_name_with_misspelt_json_suffix_has_no_counterpart(spark, tmp_path):
    misspelt_names = ["q(JSON)", "q (json)", "q ( Json ) ", "q (JSON", "q JSON)"]
    counterparts = {"q": "q (JSON)", "q (JSON)": "q", "to json": "to json (JSON)"}
    counterparts |= dict.fromkeys(misspelt_names)
    names_df = table(spark, "query_name string", [(name,) for name in counterparts])
    names_df.write.parquet(f"{tmp_path}/query_timings.parquet")
    assert dict(timing_log.timing_names(spark, str(tmp_path)).collect()) == counterparts


def test_missing_key_is_distinct_from_explicit_null(spark, tmp_path):
    courses = {
        "a": {"satnica": None},
        "b": {"satnica": {"P": 1, "V": 2}, "nositelji": []},
        "c": {},
    }
    shapes = delivered.collection_shapes(
        spark, write_course_folder(spark, tmp_path, courses)
    )
    assert collect_sorted_rows(shapes) == [
        ("nositelji", "array", 1, 0),
        ("nositelji", "missing", 2, 0),
        ("satnica", "missing", 1, 0),
        ("satnica", "null", 1, 0),
        ("satnica", "object", 1, 2),
    ]


def test_strict_mode_fails_only_on_unparseable_hours(spark, tmp_path):
    valid_dir = write_course_folder(
        spark, tmp_path / "sound", {"a": course(1, hours={"P": "30", "V": 7.5})}
    )
    actual = delivered.hour_spellings(spark, valid_dir, strict=True)
    assert collect_sorted_rows(actual) == [("30", 1, 30), ("7.5", 1, 7)]

    invalid_dir = write_course_folder(
        spark, tmp_path / "broken", {"a": course(1, hours={"P": "15+15"})}
    )
    with pytest.raises(SparkRuntimeException, match=r"15\+15"):
        delivered.hour_spellings(spark, invalid_dir, strict=True).collect()
