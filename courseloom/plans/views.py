"""Common joins over the stored tables, shared by many jobs.

Dimensions are joined to each other first, so the large placement table is shuffled only twice.
Dimension lookups are left joins: a null or dangling foreign key yields nulls and never drops a row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courseloom.sources.catalog import Catalog

OFFERING_KEY = ["academic_year", "course_id"]
SEMESTER_KEY = ["programme_id", "semester_no"]
TAUGHT_SEMESTER_KEY = ["academic_year", *SEMESTER_KEY]
PLACEMENT_KEY = [*TAUGHT_SEMESTER_KEY, "course_id"]


def filter_by_year(df: DataFrame, year: int | None) -> DataFrame:
    """Filter to one academic year, or return all rows if ``year`` is None."""
    return df if year is None else df.filter(col("academic_year") == year)


def get_academic_years(df: DataFrame) -> list[int]:
    """Return the distinct non-null academic years in ascending order."""
    return sorted(
        year for (year,) in df.select("academic_year").dropna().distinct().collect()
    )


def _read_link_table(catalog: Catalog, name: str, year: int | None) -> DataFrame:
    return catalog.read(name) if year is None else catalog.read_for_years(name, year)


def get_taught_semesters(catalog: Catalog) -> DataFrame:
    """Return each ``semester_year`` row with its ``programme_id`` and ``semester_no``."""
    return catalog.read("semester_year").join(
        catalog.read("semester"), "semester_id", "left"
    )


def get_offered_courses(catalog: Catalog) -> DataFrame:
    """Return each offering with its course's code, name and credits."""
    return catalog.read("course_year").join(catalog.read("course"), "course_id", "left")


def get_valid_holders(catalog: Catalog) -> DataFrame:
    """Return the ``course_holder`` rows whose ``staff_id`` exists in ``staff``."""
    return catalog.read("course_holder").join(catalog.read("staff"), "staff_id", "semi")


def get_holder_offerings(catalog: Catalog, year: int | None = None) -> DataFrame:
    """Inner-join the ``course_holder`` rows to their offerings."""
    offerings = filter_by_year(catalog.read("course_year"), year)
    return _read_link_table(catalog, "course_holder", year).join(
        offerings, "course_year_id"
    )


def _join_placements(
    catalog: Catalog, semesters: DataFrame, offerings: DataFrame, year: int | None
) -> DataFrame:
    placements = _read_link_table(catalog, "semester_course", year)
    with_semesters = filter_by_year(
        placements.join(semesters, "semester_year_id", "left"), year
    )
    return with_semesters.join(
        offerings.drop("academic_year"), "course_year_id", "left"
    )


def get_stored_placements(catalog: Catalog, year: int | None = None) -> DataFrame:
    """Return placements with their natural key, using the semester's year, not the offering's."""
    return _join_placements(
        catalog, get_taught_semesters(catalog), catalog.read("course_year"), year
    )


def get_curriculum(catalog: Catalog, year: int | None = None) -> DataFrame:
    """Return :func:`get_stored_placements` enriched with course, programme and level columns."""
    programmes = catalog.read("programme").join(
        catalog.read("level"), "level_id", "left"
    )
    semesters = get_taught_semesters(catalog).join(programmes, "programme_id", "left")
    return _join_placements(catalog, semesters, get_offered_courses(catalog), year)
