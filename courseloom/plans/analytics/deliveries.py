"""Profile the delivered documents before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    zeroifnull,
)

from courseloom.operators.components import find_connected_components
from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.plans.documents import flatten, search, shape
from courseloom.workspace import materialize

# Sketches of 2 ** 14 buckets have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_DISTINCT_COUNT_COLUMNS = {
    "programmes": "programme_id",
    "courses": "course_id",
    "lecturers": "staff_id",
}


def estimate_counts(documents: DataFrame) -> DataFrame:
    """Count the placements and estimate their distinct ids, per year and for ``all`` years.

    The documents are read once. The overall estimates merge the yearly HyperLogLog sketches.
    """
    staff_ids = shape.get_staff_ids(col("course"))
    placement_staff = flatten.flatten_placement_records(
        documents, shape.HOLDERS
    ).select(
        "academic_year",
        "programme_id",
        "course_id",
        posexplode_outer(staff_ids).alias("holder_index", "staff_id"),
    )
    yearly_sketches = placement_staff.groupBy("academic_year").agg(
        count_if(zeroifnull("holder_index") == 0).alias("placements"),
        *[
            hll_sketch_agg(id_column, _HLL_LG_CONFIG_K).alias(name)
            for name, id_column in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )
    scopes = explode(array(col("academic_year").cast("string"), lit("all")))
    by_scope = yearly_sketches.withColumn("scope", scopes).groupBy("scope")
    return by_scope.agg(
        F.sum("placements").alias("placements"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )


def group_linked_course_ids(documents: DataFrame) -> DataFrame:
    """Group the course ids that are transitively connected by shared course keys."""
    key_id_pairs = search.find_course_records(documents).select(
        "course_key", "course_id"
    )
    key_id_pairs = materialize(key_id_pairs.dropna().distinct(), "ties")
    components = find_connected_components(key_id_pairs, "course_key", "course_id")
    # All ids of a key are in the same component, so count each key once, under its smallest id.
    min_id_per_key = key_id_pairs.groupBy("course_key").agg(
        F.min("course_id").alias("course_id")
    )
    keys_per_id = (
        min_id_per_key.groupBy("course_id").count().join(components, "course_id")
    )
    key_counts = aggregate_for_skew_join(
        keys_per_id, ["component"], group_keys=F.sum("count")
    )
    return components.join(key_counts, "component").select(
        "course_id",
        col("component").alias("group_id"),
        col("size").alias("group_courses"),
        "group_keys",
    )
