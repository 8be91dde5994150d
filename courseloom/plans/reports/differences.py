"""Reconcile a year's relational reports with their document-based equivalents.

Row order is irrelevant, so both sides are compared before sorting or row numbering.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from courseloom.operators.multisets import diff_counts, diff_rows
from courseloom.plans import views
from courseloom.plans.documents import flatten
from courseloom.plans.reports import from_documents, relational
from courseloom.plans.views import filter_by_year
from courseloom.sources.catalog import Catalog

_PLACEMENT_COLUMNS = ["semester_no", "course_name", "ects", "mandatory"]


def courses_per_holder(catalog: Catalog, documents: DataFrame, year: int) -> DataFrame:
    """Return the lecturers, by id, whose course counts differ between the two reports."""
    sql_df = relational.count_offerings_per_holder(catalog, year)
    json_df = from_documents.count_courses_per_holder(
        filter_by_year(documents, year)
    ).dropna(subset="staff_id")
    joined_df = sql_df.select("staff_id", col("course_count").alias("sql_count")).join(
        json_df.select("staff_id", col("course_count").alias("json_count")),
        "staff_id",
        "full",
    )
    return joined_df.fillna(0).filter(col("sql_count") != col("json_count"))


def holder_courses(
    catalog: Catalog, documents: DataFrame, year: int, surname: str
) -> DataFrame:
    """Return the course names whose row counts differ between the two reports for a surname."""
    return diff_counts(
        ["course_name"],
        sql_rows=relational.holder_courses(catalog, year, surname),
        json_rows=from_documents.find_courses_by_surname(
            filter_by_year(documents, year), surname
        ),
    )


def hours_per_credit(catalog: Catalog, documents: DataFrame, year: int) -> DataFrame:
    """Return courses of any credit value that are on one side only or differ in credits or hours."""
    sql_df = (
        filter_by_year(views.get_offered_courses(catalog), year)
        .dropna(subset="course_id")
        .join(catalog.read("course_hours"), "course_year_id", "left")
        .groupBy("course_id", col("ects").cast("double").alias("ects"))
        .agg(F.sum("contact_hours").alias("total_hours"))
    )
    json_df = from_documents.course_hours(filter_by_year(documents, year)).dropna(
        subset="course_id"
    )
    values = struct("ects", "total_hours")
    joined_df = sql_df.select("course_id", values.alias("sql")).join(
        json_df.select("course_id", values.alias("json")), "course_id", "full"
    )
    sql_values = col("sql")
    json_values = col("json")
    status = (
        when(json_values.isNull(), "sql_only")
        .when(sql_values.isNull(), "json_only")
        .otherwise("different")
    )
    return joined_df.filter(~sql_values.eqNullSafe(json_values)).select(
        "course_id",
        status.alias("status"),
        sql_values["ects"].alias("sql_ects"),
        json_values["ects"].alias("json_ects"),
        sql_values["total_hours"].alias("sql_hours"),
        json_values["total_hours"].alias("json_hours"),
    )


def programme_curriculum(
    catalog: Catalog, documents: DataFrame, year: int, acronym: str
) -> DataFrame:
    """Return the extra placement rows on either ``side`` for the programmes with the acronym."""
    return diff_rows(
        _PLACEMENT_COLUMNS,
        sql=views.get_curriculum(catalog, year).filter(col("acronym") == acronym),
        json=flatten.flatten_placements_for_acronym(
            filter_by_year(documents, year), acronym
        ),
    )


def full_curriculum(catalog: Catalog, documents: DataFrame, year: int) -> DataFrame:
    """Return the extra placement rows on either ``side``."""
    return diff_rows(
        ["programme_name", *_PLACEMENT_COLUMNS],
        sql=views.get_curriculum(catalog, year),
        json=flatten.placements(filter_by_year(documents, year)),
    )
