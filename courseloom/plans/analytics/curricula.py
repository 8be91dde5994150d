"""Analyse and compare programme curricula."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    row_number,
    try_add,
    try_divide,
    when,
    zeroifnull,
)

from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.operators.numbering import add_row_numbers
from courseloom.operators.overlaps import find_overlapping_pairs, find_similar_pairs
from courseloom.plans import views
from courseloom.sources.catalog import Catalog

_PROGRAMME_YEAR_KEY = ["programme_id", "academic_year"]


def _get_programme_offerings(catalog: Catalog) -> DataFrame:
    """Return the distinct stored offerings for each programme and year."""
    return (
        catalog.read("semester_course")
        .join(views.get_taught_semesters(catalog), "semester_year_id")
        .select(*_PROGRAMME_YEAR_KEY, "course_year_id")
        .dropna()
        .distinct()
        .join(catalog.read("course_year").drop("academic_year"), "course_year_id")
    )


def get_curriculum_changes(catalog: Catalog) -> DataFrame:
    """Return the courses that each programme added, dropped or moved since the previous year.

    A course placed in several semesters is assigned to the earliest. Only programmes with
    placements in both years are compared.
    """
    # Each placement is the new state of its own year and the old state of the next.
    is_old = col("years_back") == 1
    courses = (
        views.get_stored_placements(catalog)
        .dropna(subset=views.PLACEMENT_KEY)
        .withColumn("years_back", explode(lit([0, 1])))
        .withColumn("academic_year", try_add("academic_year", "years_back"))
        .groupBy(*_PROGRAMME_YEAR_KEY, "course_id")
        .agg(
            F.min(when(is_old, col("semester_no"))).alias("old_semester_no"),
            F.min(when(~is_old, col("semester_no"))).alias("new_semester_no"),
        )
    )
    old_semester = col("old_semester_no")
    new_semester = col("new_semester_no")
    in_both_years = least(count(old_semester), count(new_semester)) > 0
    comparable_years = aggregate_for_skew_join(
        courses, _PROGRAMME_YEAR_KEY, in_both=in_both_years
    ).filter("in_both")
    change_kind = (
        when(old_semester.isNull(), "added")
        .when(new_semester.isNull(), "dropped")
        .otherwise("moved")
    )
    changed = courses.filter(~old_semester.eqNullSafe(new_semester)).join(
        comparable_years, _PROGRAMME_YEAR_KEY, "semi"
    )
    return changed.select(
        *_PROGRAMME_YEAR_KEY,
        "course_id",
        change_kind.alias("change_kind"),
        old_semester,
        new_semester,
    )


def sum_semester_credits(catalog: Catalog) -> DataFrame:
    """Return mandatory and elective course counts and credit totals for each taught semester."""
    mandatory = col("mandatory")
    credits = col("ects")
    aggregates = {
        "mandatory_courses": count_if(mandatory),
        "elective_courses": count_if(~mandatory),
        "mandatory_ects": F.sum(when(mandatory, credits)),
        "elective_ects": F.sum(when(~mandatory, credits)),
    }
    semester_totals = (
        catalog.read("semester_course")
        .join(views.get_offered_courses(catalog), "course_year_id", "left")
        .groupBy("semester_year_id")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    semesters = views.get_taught_semesters(catalog).join(
        semester_totals, "semester_year_id", "left"
    )
    return semesters.select(
        "semester_year_id",
        *views.TAUGHT_SEMESTER_KEY,
        *[zeroifnull(name).alias(name) for name in aggregates],
    )


def sum_hours_by_teaching_type(catalog: Catalog) -> DataFrame:
    """Return each programme's yearly hours by teaching type, with each type's share of the total."""
    hours = _get_programme_offerings(catalog).join(
        catalog.read("course_hours"), "course_year_id"
    )
    by_type = hours.groupBy(*_PROGRAMME_YEAR_KEY, "type_acronym").agg(
        count("*").alias("offerings"),
        zeroifnull(F.sum("contact_hours")).alias("total_hours"),
    )
    programme_total = F.sum("total_hours").over(Window.partitionBy(_PROGRAMME_YEAR_KEY))
    return by_type.withColumn("hours_share", try_divide("total_hours", programme_total))


def top_exchange_courses(catalog: Catalog, top_n: int) -> DataFrame:
    """Return the ``top_n`` offerings by number of exchange students for each programme and year."""
    students = col("erasmus_students")
    rank_window = Window.partitionBy(_PROGRAMME_YEAR_KEY).orderBy(
        students.desc(), "course_year_id"
    )
    return (
        _get_programme_offerings(catalog)
        .filter(students > 0)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .join(catalog.read("course"), "course_id", "left")
        .select(
            *_PROGRAMME_YEAR_KEY, "rank_no", "course_year_id", "course_name", students
        )
    )


def find_co_occurring_courses(catalog: Catalog, min_support: int) -> DataFrame:
    """Find the course pairs that share at least ``min_support`` taught semesters, with their lift."""
    placements = catalog.read("semester_course").join(
        catalog.read("course_year"), "course_year_id"
    )
    baskets = placements.select("course_id", "semester_year_id").dropna().distinct()
    num_baskets = baskets.agg(count_distinct("semester_year_id")).scalar()
    pairs = find_overlapping_pairs(
        baskets, "course_id", "semester_year_id", min_support
    )
    pairs = pairs.toDF("course_a", "course_b", "together", "baskets_a", "baskets_b")
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("together").cast("double") * num_baskets / support_product
    )


def find_similar_programmes(catalog: Catalog, threshold: float) -> DataFrame:
    """Find the programme pairs whose course sets in a year meet a Jaccard similarity threshold."""
    placements = views.get_stored_placements(catalog)
    courses = placements.select(*_PROGRAMME_YEAR_KEY, "course_id").dropna().distinct()
    pairs = find_similar_pairs(
        courses, "programme_id", "course_id", threshold, ["academic_year"]
    )
    return pairs.toDF(
        "academic_year", "programme_a", "programme_b", "shared_courses", "similarity"
    )


def course_index(catalog: Catalog, collation: str) -> DataFrame:
    """Return each course with the dense rank of its name under a collation; nulls sort first."""
    courses = catalog.read("course").select("course_id", "course_name")
    collated_name = collate("course_name", collation)
    ranks = add_row_numbers(
        courses.select(collated_name.alias("name")).distinct(), ["name"], "name_rank"
    )
    ranked = courses.join(ranks, collated_name == col("name"), "left")
    return ranked.select(
        *courses.columns, coalesce("name_rank", lit(1)).alias("name_rank")
    )
