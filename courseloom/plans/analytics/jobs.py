"""Entry points for the analytics jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans.analytics import curricula, deliveries, models, teaching
from courseloom.sources.snapshot import Snapshot, read_documents


def curriculum_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courses that each programme added, dropped or moved from one year to the next."""
    return curricula.get_curriculum_changes(Snapshot(spark, data_dir))


def semester_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mandatory and elective course counts and credits for each taught semester."""
    return curricula.sum_semester_credits(Snapshot(spark, data_dir))


def hours_by_teaching_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum contact hours by programme, year and teaching type."""
    return curricula.sum_hours_by_teaching_type(Snapshot(spark, data_dir))


def top_exchange_courses(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """List the offerings with the most exchange students in each programme and year."""
    return curricula.top_exchange_courses(Snapshot(spark, data_dir), top)


def courses_placed_together(
    spark: SparkSession, data_dir: str, at_least: int = 3
) -> DataFrame:
    """Find course pairs that often co-occur in a semester, so their timetables must not clash."""
    return curricula.find_co_occurring_courses(Snapshot(spark, data_dir), at_least)


def similar_programmes(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find programmes with similar curricula in the same year."""
    return curricula.find_similar_programmes(Snapshot(spark, data_dir), threshold)


def course_index_local_order(
    spark: SparkSession, data_dir: str, collation: str = "hr_CI"
) -> DataFrame:
    """Rank course names by collation (default: Croatian, case-insensitive, accent-sensitive)."""
    return curricula.course_index(Snapshot(spark, data_dir), collation)


def teaching_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lecturer's yearly load, splitting an offering's hours among its holders."""
    return teaching.compute_teaching_load(Snapshot(spark, data_dir))


def co_teaching_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lecturers into connected components, linked by the offerings they co-teach."""
    return teaching.find_co_teaching_groups(Snapshot(spark, data_dir))


def suggest_holders(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Suggest lecturers for unstaffed offerings, based on the same course or the same semester."""
    return teaching.suggest_holders(Snapshot(spark, data_dir), top)


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of programmes, courses and lecturers in the documents."""
    return deliveries.estimate_counts(read_documents(spark, data_dir))


def course_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group course ids linked by shared course keys, on which the two report variants disagree."""
    return deliveries.group_linked_course_ids(read_documents(spark, data_dir))


def predict_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict credits from contact hours, to impute missing values and spot outliers."""
    return models.predict_credits(Snapshot(spark, data_dir))


def cluster_teaching_mix(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster offerings by the distribution of their hours across teaching types."""
    return models.cluster_teaching_mix(Snapshot(spark, data_dir), clusters)
