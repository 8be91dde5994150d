"""The five standard reports, computed from the stored tables.

Every sort ends with tie-breaker ids that are not in the output. They make the order deterministic
and let range partitioning split long runs of equal sort keys that would otherwise go to one task.

Names are compared and sorted by code point, unless a ``collation`` such as ``hr_CI`` is given.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, try_divide

from courseloom.operators.spellings import with_collation
from courseloom.plans import views
from courseloom.plans.views import filter_by_year
from courseloom.sources.catalog import Catalog

HOLDINGS_BY_YEAR_AND_SURNAME_SQL = """
    SELECT staff_id, course_year_id, course_id
    FROM course_holder JOIN staff USING (staff_id) JOIN course_year USING (course_year_id)
    WHERE academic_year = ? AND last_name = ?
"""

_PLACEMENT_COLUMNS = ["course_name", "ects", "semester_no", "mandatory"]


def _semester_order() -> list[Column | str]:
    return ["semester_no", desc("mandatory"), "semester_year_id", "course_year_id"]


def count_offerings_per_holder(catalog: Catalog, year: int) -> DataFrame:
    """Return each lecturer who holds an offering in the year, with their ``course_count``."""
    offerings_df = views.get_holder_offerings(catalog, year)
    counts_df = offerings_df.groupBy("staff_id").agg(count("*").alias("course_count"))
    return counts_df.join(catalog.read("staff"), "staff_id")


def courses_per_holder(catalog: Catalog, year: int) -> DataFrame:
    """Rank lecturers by offering count descending. Lecturers with the same name are not merged."""
    ranked_df = count_offerings_per_holder(catalog, year).orderBy(
        desc("course_count"), "staff_id"
    )
    return ranked_df.select("first_name", "last_name", "course_count")


def holder_courses(
    catalog: Catalog, year: int, surname: str, collation: str | None = None
) -> DataFrame:
    """Return one row per lecturer and offering held, for lecturers with the surname."""
    lecturers_df = catalog.read("staff").filter(
        with_collation("last_name", collation) == surname
    )
    return (
        lecturers_df.join(catalog.read_for_years("course_holder", year), "staff_id")
        .join(filter_by_year(catalog.read("course_year"), year), "course_year_id")
        .join(catalog.read("course"), "course_id", "left")
        .select("first_name", "last_name", "course_name")
    )


def hours_per_credit(catalog: Catalog, year: int, credits: float) -> DataFrame:
    """Return total hours and hours per credit, highest first. Same-name courses are merged."""
    offerings_df = filter_by_year(views.get_offered_courses(catalog), year).filter(
        col("ects") == credits
    )
    totals_df = (
        offerings_df.join(
            catalog.read_for_years("course_hours", year), "course_year_id", "left"
        )
        .groupBy("course_name", "ects")
        .agg(F.sum("contact_hours").alias("total_hours"))
    )
    ratio = try_divide("total_hours", col("ects").cast("double"))
    return totals_df.withColumn("hours_per_ects", ratio).orderBy(
        desc_nulls_last("hours_per_ects"), "course_name"
    )


def programme_curriculum(
    catalog: Catalog, year: int, acronym: str, collation: str | None = None
) -> DataFrame:
    """List the placements of all programmes with the acronym, by semester, mandatory first."""
    placements_df = views.get_curriculum(catalog, year).filter(
        with_collation("acronym", collation) == acronym
    )
    return placements_df.orderBy(_semester_order()).select(_PLACEMENT_COLUMNS)


def full_curriculum(
    catalog: Catalog, year: int, collation: str | None = None
) -> DataFrame:
    """List all placements by level, programme, module and semester, mandatory first."""
    sort_keys = [
        with_collation(column, collation)
        for column in ("level_name", "programme_name", "module_name")
    ]
    placements_df = views.get_curriculum(catalog, year).orderBy(
        *sort_keys, *_semester_order()
    )
    return placements_df.select(
        *_PLACEMENT_COLUMNS, "programme_name", "module_name", "level_name"
    )


def full_curriculum_all_years(catalog: Catalog) -> DataFrame:
    """Return :func:`full_curriculum` for all years in order, with each placement's natural key."""
    placements_df = views.get_curriculum(catalog).orderBy(
        "academic_year",
        "level_name",
        "programme_name",
        "module_name",
        *_semester_order(),
    )
    return placements_df.select(
        *views.PLACEMENT_KEY,
        "course_name",
        "ects",
        "mandatory",
        "programme_name",
        "module_name",
        "level_name",
    )
