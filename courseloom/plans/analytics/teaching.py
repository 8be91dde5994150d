"""Teaching load, co-teaching groups and lecturer suggestions for unstaffed offerings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from courseloom.operators.components import find_connected_components
from courseloom.operators.joins import join_in_blocks, aggregate_for_skew_join
from courseloom.operators.multisets import union_all
from courseloom.operators.overlaps import count_distinct_neighbours
from courseloom.plans.views import get_valid_holders
from courseloom.sources.catalog import Catalog
from courseloom.workspace import materialize

# Exponential decay factor applied to a holder's weight for each year of an offering's age.
_YEARLY_DECAY = 0.5


def compute_teaching_load(catalog: Catalog) -> DataFrame:
    """Compute each lecturer's offering count and hours per year.

    An offering's hours are split equally among its holders. A lecturer with no offerings gets one
    row of zeros with a null year.
    """
    holders = catalog.read("course_holder")
    # Union instead of two joins, so the per-offering aggregates are joined to holders only once.
    combined = (
        catalog.read("course_year")
        .select("course_year_id", "academic_year")
        .unionByName(holders, allowMissingColumns=True)
        .unionByName(catalog.read("course_hours"), allowMissingColumns=True)
    )
    offering_stats = aggregate_for_skew_join(
        combined,
        ["course_year_id"],
        academic_year=F.max("academic_year"),
        holders=count("staff_id"),
        hours=zeroifnull(F.sum("contact_hours")),
    ).dropna(subset="academic_year")
    assignments = holders.join(offering_stats, "course_year_id")
    loads = assignments.groupBy("staff_id", "academic_year").agg(
        count("*").alias("offerings"),
        count_if(col("holders") == 1).alias("sole_offerings"),
        F.sum(col("hours") / col("holders")).alias("shared_hours"),
    )
    staff_loads = (
        catalog.read("staff").select("staff_id").join(loads, "staff_id", "left")
    )
    return staff_loads.fillna(0, ["offerings", "sole_offerings", "shared_hours"])


def find_co_teaching_groups(catalog: Catalog) -> DataFrame:
    """Return each lecturer's connected component and number of direct ``colleagues``.

    Two lecturers are linked if they hold the same offering.
    """
    holders = materialize(get_valid_holders(catalog), "holders")
    return (
        catalog.read("staff")
        .join(
            find_connected_components(holders, "course_year_id", "staff_id"),
            "staff_id",
            "left",
        )
        .join(
            count_distinct_neighbours(holders, "course_year_id", "staff_id"),
            "staff_id",
            "left",
        )
        .select(
            "staff_id",
            coalesce("component", "staff_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
            zeroifnull("partners").alias("colleagues"),
        )
    )


def _top_n_per_group(scored: DataFrame, group_col: str, top: int) -> DataFrame:
    window = Window.partitionBy(group_col).orderBy(desc("score"), "staff_id")
    return scored.withColumn("rank_no", row_number().over(window)).filter(
        col("rank_no") <= top
    )


def _get_top_lecturers(weighted: DataFrame, group_col: str, top: int) -> DataFrame:
    """Return the lecturers with the highest total ``weight`` in each group."""
    scored = weighted.groupBy(group_col, "staff_id").agg(F.sum("weight").alias("score"))
    return materialize(
        _top_n_per_group(scored, group_col, top).drop("rank_no"), "leaders"
    )


def _get_top_lecturers_by_course(catalog: Catalog, top: int) -> DataFrame:
    """Return the most frequent holders of each course, weighted by recency."""
    offerings = catalog.read("course_year")
    age = offerings.agg(F.max("academic_year")).scalar().cast("double") - col(
        "academic_year"
    )
    assignments = get_valid_holders(catalog).join(offerings, "course_year_id")
    return _get_top_lecturers(
        assignments.withColumn("weight", zeroifnull(_YEARLY_DECAY**age)),
        "course_id",
        top,
    )


def _get_top_lecturers_by_semester(catalog: Catalog, top: int) -> DataFrame:
    """Return the lecturers with the largest weighted share of each taught semester's offerings.

    Each offering has a total weight of 1, split equally across its semesters and holders, so an
    offering placed in many semesters contributes less to each.
    """
    placements = catalog.read("semester_course").select(
        "course_year_id", "semester_year_id"
    )
    holders = get_valid_holders(catalog)
    offering_weights = aggregate_for_skew_join(
        placements.unionByName(holders, allowMissingColumns=True),
        ["course_year_id"],
        weight=try_divide(lit(1), count("semester_year_id") * count("staff_id")),
    )
    holder_weights = materialize(
        holders.join(offering_weights, "course_year_id"), "votes"
    )
    return _get_top_lecturers(
        join_in_blocks(placements, holder_weights, ["course_year_id"]),
        "semester_year_id",
        top,
    )


def suggest_holders(catalog: Catalog, top: int) -> DataFrame:
    """Suggest lecturers for each offering without a known holder, with ``reason`` and ``score``.

    Holders of the same course rank first, followed by the top lecturers of any of the offering's
    semesters. Each lecturer is ranked by their best-scoring source, so the overall top N is a
    subset of the per-source top N and no other offering-lecturer pairs need to be generated.
    """
    staffed = get_valid_holders(catalog).select("course_year_id").distinct()
    vacant = materialize(
        catalog.read("course_year").join(staffed, "course_year_id", "anti"), "vacant"
    )
    same_course = vacant.join(_get_top_lecturers_by_course(catalog, top), "course_id")
    same_semester = vacant.join(catalog.read("semester_course"), "course_year_id").join(
        _get_top_lecturers_by_semester(catalog, top), "semester_year_id"
    )

    key_cols = ["course_year_id", "course_id", "academic_year", "staff_id"]
    candidates = union_all(
        df.select(
            *key_cols, struct(lit(is_direct).alias("direct"), "score").alias("score")
        )
        for is_direct, df in ((True, same_course), (False, same_semester))
    )
    scored = candidates.groupBy(key_cols).agg(F.max("score").alias("score"))
    reason = when(col("score.direct"), "same_course").otherwise("same_semester")
    return _top_n_per_group(scored, "course_year_id", top).select(
        *key_cols, "rank_no", reason.alias("reason"), "score.score"
    )
