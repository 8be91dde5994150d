"""Tests for approximate and ML jobs, evaluated against error bounds and on held-out data."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from courseloom.plans.analytics import jobs, models, teaching
from courseloom.sources.snapshot import Snapshot
from courseloom.sources.store import ParquetStore
from tests.builders import InMemoryCatalog, collect_sorted_rows
from tests.comparison import assert_tables_equal, run_reference_query


def test_distinct_counts_are_within_five_percent(spark, larger_dir):
    exact = {
        row["scope"]: row
        for row in run_reference_query(larger_dir, "exact_catalog_counts").to_pylist()
    }
    estimates = jobs.approx_catalog_counts(spark, larger_dir).collect()
    assert sorted(row.scope for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.placements == exact[row.scope]["placements"]
        for name in ("programmes", "courses", "lecturers"):
            assert row[name] == pytest.approx(exact[row.scope][name], rel=0.05, abs=2)


def test_credit_prediction_error_is_comparable_to_linear_baseline(spark, larger_dir):
    predictions = jobs.predict_credits(spark, larger_dir)
    assert_tables_equal(
        predictions.drop("predicted_ects"),
        run_reference_query(larger_dir, "modelled_courses"),
    )
    courses = predictions.toArrow().to_pandas()
    train, test = (courses[courses.data_split == split] for split in ("train", "test"))
    baseline = np.polynomial.Polynomial.fit(
        train.total_hours, train.ects.astype(float), 1
    )
    credits = test.ects.astype(float)
    model_mae = np.abs(test.predicted_ects - credits).mean()
    baseline_mae = np.abs(baseline(test.total_hours) - credits).mean()
    assert np.isfinite(courses.predicted_ects).all()
    assert model_mae <= 1.1 * baseline_mae


def make_catalog_with_hours(spark, courses):
    """Build a catalog from (course id, credits, lecture hours) tuples."""
    return InMemoryCatalog(
        spark,
        course=[
            (n, None, None, credits and Decimal(credits)) for n, credits, _ in courses
        ],
        course_year=[(n, n, 2023, 0) for n, _, _ in courses],
        course_hours=[(n, 1, "P", hours) for n, _, hours in courses],
    )


@pytest.mark.parametrize(
    ("train", "prediction"), [([], 0), ([(1, 4, 60)], 4), ([(1, 2, 30), (2, 4, 60)], 6)]
)
def test_model_is_fitted_on_training_split_only(spark, train, prediction):
    source = make_catalog_with_hours(spark, [*train, (5, 99, 90), (6, None, 90)])
    predictions = models.predict_credits(source)
    held_out = predictions.where(col("data_split") != "train").collect()
    assert [row.predicted_ects for row in held_out] == pytest.approx(
        [prediction] * 2, abs=0.05
    )


def test_clusters_explain_most_variance_and_centroid_distances_are_exact(
    spark, larger_dir
):
    hours = Snapshot(spark, larger_dir).read("course_hours").where("contact_hours > 0")
    hours_by_type = (
        hours.toArrow()
        .to_pandas()
        .pivot(index="course_year_id", columns="type_acronym", values="contact_hours")
    )
    mixes = hours_by_type.fillna(0).div(hours_by_type.sum(axis=1), axis=0)
    clusters = jobs.cluster_teaching_mix(spark, larger_dir).toArrow().to_pandas()
    clusters = clusters.set_index("course_year_id").sort_index()

    assert list(clusters.index) == list(mixes.index)
    assert set(clusters.cluster_id) == set(range(5))
    residuals = mixes - mixes.groupby(clusters.cluster_id).transform("mean")
    assert np.allclose(clusters.distance, np.linalg.norm(residuals, axis=1))
    assert (clusters.distance**2).sum() <= 0.4 * (
        (mixes - mixes.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_handles_fewer_distinct_mixes_than_clusters(spark):
    hours = [(1, 1, "P", 30), (2, 1, "P", 45), (3, 2, "V", 10), (4, 2, "V", 0)]
    actual = collect_sorted_rows(
        models.cluster_teaching_mix(InMemoryCatalog(spark, course_hours=hours), 5)
    )
    assert [(offering, distance) for offering, _, _, distance in actual] == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert actual[0][2] == actual[1][2] != actual[2][2]


def test_mixes_that_differ_only_in_rare_types_fill_all_clusters(spark):
    common_hours = [(1, 1, f"a{n}", 1) for n in range(250)]
    rare_hours = [(n, 1, f"z{n}", n) for n in range(2, 9)]
    clusters = models.cluster_teaching_mix(
        InMemoryCatalog(spark, course_hours=common_hours + rare_hours), 5
    )
    clusters = clusters.toArrow().to_pandas().set_index("course_year_id").sort_index()

    assert set(clusters.cluster_id) == set(range(5))
    # The optimal clustering groups the uniform mix, which lies near the origin, with three of the others.
    sizes = clusters.groupby("cluster_id").distance.transform("size")
    assert sizes[1] == 4 and (clusters.distance[sizes == 1] == 0).sum() == 4
    assert (clusters.distance**2).sum() == pytest.approx((3 + 1 / 250) * 3 / 4)


def test_less_frequent_teaching_types_can_determine_clusters(spark):
    common_hours = [
        (n, 1, f"a{type_index}", 1) for n in range(50) for type_index in range(200)
    ]
    dominant_hours = [(n, 1, f"z{n % 5}", 1000 + 40 * (n // 5)) for n in range(50)]
    rows = models.cluster_teaching_mix(
        InMemoryCatalog(spark, course_hours=common_hours + dominant_hours), 5
    ).collect()
    assert len({(row.course_year_id % 5, row.cluster_id) for row in rows}) == 5
    assert sum(row.distance**2 for row in rows) < 0.016


def test_model_learns_per_type_coefficients_at_high_cardinality(spark):
    rare_ids = range(10_000, 15_000)
    common_ids = range(6000)
    source = InMemoryCatalog(
        spark,
        course=[
            (n, None, None, Decimal(2 if n % 301 % 2 else 8))
            for n in [*common_ids, *rare_ids]
        ],
        course_year=[(n, n, 2023, 0) for n in [*common_ids, *rare_ids]],
        course_hours=[
            (n, 1, str(n if n in rare_ids else n % 301), 30)
            for n in [*common_ids, *rare_ids]
        ],
    )
    held_out = models.predict_credits(source).where(
        "data_split = 'test' AND course_id < 6000"
    )
    # Total hours are constant, so a linear fit on them alone is off by 3 credits.
    assert (
        held_out.agg(F.max(F.abs(col("predicted_ects") - col("ects")))).first()[0] < 1
    )


def test_co_holder_of_all_other_semester_courses_ranks_first(spark):
    source = InMemoryCatalog(
        spark,
        staff=[(n, None, None, None, None) for n in (1, 2, 3, 9)],
        course_year=[(n, n, 2023, 0) for n in (1, 2, 3, 4)],
        course_holder=[(n, lecturer) for n in (1, 2, 3) for lecturer in (n, 9)],
        semester_course=[(n, 50, True) for n in (1, 2, 3, 4)],
    )
    suggestions = teaching.suggest_holders(source, top=2)
    assert collect_sorted_rows(suggestions, "rank_no", "staff_id", "score") == [
        (1, 9, 1.5),
        (2, 1, 0.5),
    ]


def test_same_course_holders_rank_above_same_semester_holders(spark):
    source = InMemoryCatalog(
        spark,
        staff=[(n, None, None, None, None) for n in (1, 2, 3)],
        course_year=[
            (10, 5, 2021, 0),
            (11, 5, 2022, 0),
            (12, 5, 2023, 0),
            (20, 6, 2023, 0),
        ],
        course_holder=[(10, 1), (11, 2), (12, 404), (20, 3)],
        semester_course=[(12, 9, True), (20, 9, True)],
    )
    suggestions = teaching.suggest_holders(source, top=3)
    assert collect_sorted_rows(
        suggestions, "course_year_id", "rank_no", "staff_id", "reason"
    ) == [
        (12, 1, 2, "same_course"),
        (12, 2, 1, "same_course"),
        (12, 3, 3, "same_semester"),
    ]


def test_hit_rate_on_held_out_holders_exceeds_sixty_percent(
    spark, larger_dir, tmp_path
):
    store = ParquetStore(spark, str(tmp_path), base=Snapshot(spark, larger_dir))
    holders = store.read("course_holder")
    is_held_out = pmod(xxhash64("course_year_id"), 10) == 0
    ground_truth = defaultdict(set)
    for offering, lecturer in holders.where(is_held_out).collect():
        ground_truth[offering].add(lecturer)
    store.replace("course_holder", holders.where(~is_held_out))

    suggestions = collect_sorted_rows(
        teaching.suggest_holders(store, top=3), "course_year_id", "staff_id"
    )
    hits = {
        offering
        for offering, lecturer in suggestions
        if lecturer in ground_truth.get(offering, ())
    }
    assert len(hits) > 0.6 * len(ground_truth)
