"""Compare names under a collation, as a database does. Without one, they are compared exactly.

Any collation that Spark supports can be used. ``hr_CI_RTRIM``, for example, follows the Croatian
alphabet and ignores case and trailing spaces, but not accents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, min_by


def with_collation(column: str, collation: str | None) -> Column:
    """Apply the collation, if any, to a column for comparing, grouping or sorting."""
    return collate(column, collation) if collation else col(column)


def deduplicate_names(df: DataFrame, column: str, collation: str | None) -> DataFrame:
    """Return one row per name, keeping the spelling that sorts first by code point."""
    names = df.select(column).distinct()
    if not collation:
        return names
    by_name = names.groupBy(with_collation(column, collation).alias("_name"))
    return by_name.agg(F.min(column).alias(column)).select(column)


def canonicalize_names(
    df: DataFrame,
    reference: DataFrame,
    column: str,
    id_column: str,
    collation: str | None,
) -> DataFrame:
    """Replace each name with the spelling of its lowest-id match in ``reference``, if any.

    Exact joins and lookups then find the same matches as a collated comparison would.
    """
    if not collation:
        return df
    collated_name = with_collation(column, collation)
    canonical_names = reference.groupBy(collated_name.alias("_name")).agg(
        min_by(column, id_column).alias("_known")
    )
    joined = df.join(canonical_names, collated_name == col("_name"), "left")
    return joined.withColumn(column, coalesce("_known", column)).select(df.columns)
