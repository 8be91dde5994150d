"""Report incoming names that match stored names under a database collation but not exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    expr,
    inline_outer,
    lit,
    struct,
    zeroifnull,
)

from courseloom.functions.json_reader import (
    EACH,
    record_type,
    select_keys,
    without_columns,
)
from courseloom.operators.multisets import union_all
from courseloom.operators.spellings import with_collation
from courseloom.plans.documents import flatten, shape
from courseloom.sources.catalog import Catalog

# Name kind -> (path in the parsed document, store table, name column, id expression).
_NAME_KINDS = {
    "level": ("programmes.programme.Info.razina", "level", "level_name", "level_id"),
    "acronym": (
        "programmes.programme.Info.akronim",
        "programme",
        "acronym",
        "programme_id",
    ),
    "surname": ("holders.holder.lastName", "staff", "last_name", "staff_id"),
    "teaching_type": (
        "hours.type_acronym",
        "teaching_type",
        "type_acronym",
        "bigint(NULL)",
    ),
}


def _count_delivered_names(documents: DataFrame) -> DataFrame:
    courses_path = (*without_columns(shape.COURSE_LISTS), EACH)
    parsed_df = flatten.parse(
        documents,
        programmes=shape.PROGRAMMES,
        holders=(
            *courses_path,
            select_keys(shape.HOLDERS),
            EACH.value_as("holder", record_type("lastName")),
        ),
        hours=(
            *courses_path,
            select_keys(shape.HOURS),
            EACH.of_any_kind().key_as("type_acronym"),
        ),
    )
    kind_structs = [
        struct(lit(kind), col(spec[0]).alias("names"))
        for kind, spec in _NAME_KINDS.items()
    ]
    by_kind_df = parsed_df.select(
        inline_outer(array(kind_structs)).alias("name_kind", "names")
    )
    names_df = by_kind_df.select(
        "name_kind", explode_outer("names").alias("delivered_name")
    ).dropna()
    return names_df.groupBy(names_df.columns).agg(count("*").alias("mentions"))


def match_stored_names(
    documents: DataFrame, catalog: Catalog, collation: str
) -> DataFrame:
    """Match each distinct incoming level, acronym, surname and teaching type against the store.

    Exact and collated matches are counted separately. ``stored_name`` is the first match in code
    point order, and ``stored_id`` is the smallest matching id. Both sides are aggregated before
    the join, so a very common name does not cause skew.
    """
    stored_df = union_all(
        catalog.read(table).selectExpr(
            f"'{kind}' AS kind", f"{name_column} AS name", f"{id_expr} AS id"
        )
        for kind, (_, table, name_column, id_expr) in _NAME_KINDS.items()
    )
    name_counts_df = stored_df.groupBy("kind", "name").agg(
        count("*").alias("n"), F.min("id").alias("id")
    )
    exact_df = name_counts_df.select("kind", "name", "n").toDF(
        "name_kind", "delivered_name", "n_exact"
    )
    collated_df = name_counts_df.groupBy(
        "kind", with_collation("name", collation).alias("match")
    ).agg(
        F.sum("n").alias("n_alike"),
        F.min("name").alias("stored_name"),
        F.min("id").alias("stored_id"),
    )
    join_conditions = [
        expr("name_kind = kind"),
        with_collation("delivered_name", collation) == col("match"),
    ]
    incoming_df = _count_delivered_names(documents)
    return (
        incoming_df.join(exact_df, ["name_kind", "delivered_name"], "left")
        .join(collated_df, join_conditions, "left")
        .select(
            *incoming_df.columns,
            zeroifnull("n_exact").alias("exact_matches"),
            zeroifnull("n_alike").alias("collated_matches"),
            "stored_name",
            "stored_id",
        )
    )
