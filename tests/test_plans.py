"""Tests for physical plan properties that affect job scalability."""

import json
import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from courseloom.operators.joins import lookup_id
from courseloom.plans.documents import flatten
from courseloom.plans.quality import deliveries
from courseloom.plans.reports import relational
from courseloom.registry import JOBS
from tests.builders import (
    catalog,
    course,
    documents,
    make_programme,
    make_semester,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "transform", [flatten.placements, flatten.identified_holders, deliveries.assess]
)
def test_per_document_transforms_do_not_shuffle(spark, sample_dir, plan_of, transform):
    documents_df = spark.read.parquet(f"{sample_dir}/catalog_docs.parquet")
    assert "Exchange" not in plan_of(transform(documents_df))


@pytest.mark.parametrize(
    "name",
    [
        "approx_catalog_counts",
        "diff_full_curriculum",
        "diff_holder_courses",
        "join_lookup_lenient",
        "json_deep_values",
        "unnest_holders",
        "unnest_hours",
    ],
)
def test_documents_are_decoded_once(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert plan.count(") ArrowEvalPython") == 1
    assert "SinglePartition" not in plan


def test_year_filter_is_pushed_down_to_document_scan(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["diff_courses_per_holder"](spark, sample_dir))
    scan = plan[plan.index("catalog_docs.parquet") :].split("\n\n")[0]
    assert "EqualTo(academic_year,2023)" in scan


def test_reports_prune_partitions_and_columns(loaded_store, plan_of):
    plan = plan_of(relational.programme_curriculum(loaded_store, 2023, "PD-I"))
    assert "EqualTo(acronym,PD-I)" in plan
    partition_filters = [
        line
        for line in plan.splitlines()
        if "PartitionFilters" in line and "2023" in line
    ]
    assert len(partition_filters) == len(["semester_year", "semester_course"])
    assert "course_code" not in plan


def test_lookup_uses_adaptive_skew_join(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), xxhash64("id")
    )
    joined_df = lookup_id(
        skewed_df, spark.range(100).withColumn("key", col("id") * 7), ["key"], "id"
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_flatten_codegen_stays_below_jit_method_size_limit(
    spark, settings, sample_dir, plan_of
):
    settings({"spark.sql.adaptive.enabled": False})
    placements_df = flatten.placements(
        spark.read.parquet(f"{sample_dir}/catalog_docs.parquet")
    )
    generated_code = plan_of(placements_df, "codegen")
    assert (
        0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
    )


@pytest.mark.parametrize(
    ("acronym", "spellings"),
    [
        ("PD-I", ["PD-I", r"PD\u002dI", r"\u0050\u0044\u002D\u0049"]),
        ('ć/"\\😀', [r"ć/\"\\😀", r"\u0107\/\u0022\u005C\ud83d\uDE00"]),
    ],
)
def test_acronym_prefilter_keeps_only_literal_or_json_escaped_matches(
    spark, acronym, spellings
):
    def make_document(encoded_acronym):
        target, other = (
            make_programme(n, make_semester(1, {"a": course(n)}), acronym=f"<{n}>")
            for n in (1, 2)
        )
        return json.dumps(catalog(other, target)).replace("<1>", encoded_acronym)

    documents_df = documents(
        spark, *map(make_document, [*spellings, r"\u0107 \u0050D-V"])
    )
    expected = [(doc_seq, 1) for doc_seq in range(1, len(spellings) + 1)]
    assert flatten.filter_containing_text(documents_df, acronym).count() == len(
        spellings
    )
    result_df = flatten.flatten_placements_for_acronym(documents_df, acronym)
    assert collect_sorted_rows(result_df, "doc_seq", "course_id") == expected
