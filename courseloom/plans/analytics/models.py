"""Regression and clustering models that use contact hours per teaching type as features.

Data providers define their own types, so cardinality is unbounded. Each type has its own feature
index, and vectors are sparse, so an offering's cost depends only on the types it uses.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    regr_slope,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from courseloom.operators.dedup import descending, keep_first
from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.operators.numbering import add_row_numbers
from courseloom.sources.catalog import Catalog
from courseloom.workspace import make_unique_path, materialize

# Prior strength, in pseudo-observations, for shrinking per-type credit rates to the global rate.
_PRIOR_COURSES = 5
_TEST_SPLIT_MODULUS = 5


def _aggregate_hours(hours: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Return ``total_hours`` and sparse vector ``entries`` per key, and the number of features."""
    types = add_row_numbers(
        hours.select("type_acronym").distinct(), ["type_acronym"], "coordinate", 0
    )
    by_type = hours.join(types, "type_acronym").groupBy(*keys, "coordinate")
    type_totals = by_type.agg(F.sum("contact_hours").alias("amount"))
    totals = type_totals.groupBy(keys).agg(
        F.sum("amount").alias("total_hours"),
        sort_array(collect_list(struct("coordinate", "amount"))).alias("entries"),
    )
    return totals, types.count()


def _with_features(df: DataFrame, entries: Column, num_features: int) -> DataFrame:
    """Materialize ``df`` with ``entries`` converted to a sparse ``features`` vector.

    No built-in function creates a sparse vector, so this writes the underlying struct to Parquet
    and reads it back as ``VectorUDT``.
    """
    udt_struct = struct(
        lit(0), lit(num_features), entries["coordinate"], entries["amount"]
    )
    vector = udt_struct.cast(VectorUDT.sqlType().simpleString())
    path = make_unique_path(df.sparkSession, "features")
    df.withColumn("features", vector).write.parquet(path)
    schema = StructType(list(df.schema)).add("features", VectorUDT())
    return df.sparkSession.read.schema(schema).parquet(path)


def _get_latest_offering_hours(catalog: Catalog) -> DataFrame:
    """Return the hours of each course's latest offering, with its credits and ``data_split``."""
    offerings = catalog.read("course_year").drop("erasmus_students").dropna()
    latest = keep_first(
        offerings, ["course_id"], [descending("academic_year"), "course_year_id"]
    )
    data_split = (
        when(col("ects").isNull(), "unlabelled")
        .when(col("course_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        latest.join(catalog.read("course"), "course_id")
        .join(
            catalog.read("course_hours").filter(col("contact_hours") != 0),
            "course_year_id",
        )
        .withColumn("data_split", data_split)
        .select("course_id", "data_split", "ects", "type_acronym", "contact_hours")
    )


def predict_credits(catalog: Catalog) -> DataFrame:
    """Predict each course's credits from the hours of its latest offering.

    A linear regression on total hours gives a global rate. A ridge regression on the residuals
    then adjusts it per teaching type, with more shrinkage for rarer types. Every fifth course id
    is held out as ``test``. Without training data, the prediction is 0.
    """
    hours = materialize(_get_latest_offering_hours(catalog), "latest-hours")
    totals, num_types = _aggregate_hours(hours, ["course_id", "data_split", "ects"])
    courses = _with_features(
        totals.filter(col("total_hours") > 0), col("entries"), num_types
    )

    is_train = col("data_split") == "train"
    credits = col("ects").cast("double")
    slope = zeroifnull(regr_slope(credits, "total_hours"))
    coefficients = zeroifnull(avg(credits) - slope * avg("total_hours")), slope
    intercept, global_rate = courses.filter(is_train).agg(*coefficients).first()
    prediction = intercept + global_rate * col("total_hours")

    train_df = courses.filter(is_train).withColumn("label", credits - prediction)
    mean_sq = avg((col("total_hours") / size("entries")) ** 2)
    stddev, penalty = train_df.agg(
        F.stddev("label"), try_divide(mean_sq, count("*"))
    ).first()
    if stddev:
        # Compensate for Spark dividing the penalty by the standard deviation of the labels.
        reg_param = _PRIOR_COURSES * penalty * stddev
        ridge = LinearRegression(
            regParam=reg_param, solver="l-bfgs", standardization=False
        )
        courses = ridge.fit(train_df).transform(courses)
        prediction += col("prediction")
    return courses.select(
        "course_id",
        "data_split",
        "total_hours",
        "ects",
        prediction.alias("predicted_ects"),
    )


def _compute_offering_mixes(totals: DataFrame) -> DataFrame:
    """Compute each offering's ``mix`` by normalizing its entries by its total hours."""
    total = col("total_hours")
    mix = transform(
        "entries", lambda entry: entry.withField("amount", entry.amount / total)
    )
    return totals.select("course_year_id", total, mix.alias("mix"))


def _assign_clusters(mixes: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign a ``cluster_id`` to each distinct mix, using k-means weighted by ``offerings``."""
    if num_clusters == 1 or mixes.isEmpty():
        return mixes.drop("features").withColumn("cluster_id", lit(0))
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        solver="row",
        weightCol="offerings",
        predictionCol="cluster_id",
    )
    return materialize(k_means.fit(mixes).transform(mixes).drop("features"), "clusters")


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign one mix to each empty cluster, taken from a cluster that has more than one."""
    used_ids = {
        row.cluster_id for row in assignments.select("cluster_id").distinct().collect()
    }
    for empty_id in sorted(set(range(num_clusters)) - used_ids):
        candidate = when(count("*") > 1, F.max("mix")).alias("spare")
        mix_to_move = (
            assignments.groupBy("cluster_id")
            .agg(candidate)
            .agg(F.max("spare"))
            .scalar()
        )
        cluster_id = when(col("mix") == mix_to_move, empty_id).otherwise(
            col("cluster_id")
        )
        assignments = materialize(
            assignments.withColumn("cluster_id", cluster_id), "clusters"
        )
    return assignments


def _compute_centroids(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the mean share and its ``square`` per cluster and teaching type.

    ``all_squares`` is the squared norm of the cluster's centroid.
    """
    cluster_sizes = aggregate_for_skew_join(
        assignments, ["cluster_id"], size=F.sum("offerings")
    )
    mean = col("total") / col("size")
    centroids = (
        shares.groupBy("cluster_id", "type_acronym")
        .agg(F.sum("share").alias("total"))
        .join(cluster_sizes, "cluster_id")
        .withColumns({"centre": mean, "square": (mean * mean).cast("decimal(28,26)")})
    )
    centroids = materialize(centroids, "centres")
    squared_norms = aggregate_for_skew_join(
        centroids, ["cluster_id"], all_squares=F.sum("square")
    )
    return centroids.join(squared_norms, "cluster_id")


def _compute_centroid_distances(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each offering's Euclidean distance to its centroid, over all teaching types."""
    present_sq_dist = F.sum((col("share") - col("centre")) ** 2)
    # Types absent from the offering contribute the rest of the centroid's squared norm.
    # Decimals keep the subtraction exact.
    absent_sq_dist = (F.max("all_squares") - F.sum("square")).cast("double")
    return (
        shares.join(centroids, ["cluster_id", "type_acronym"])
        .groupBy("course_year_id", "total_hours", "cluster_id")
        .agg(sqrt(present_sq_dist + absent_sq_dist).alias("distance"))
    )


def cluster_teaching_mix(
    catalog: Catalog, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Cluster offerings by their mix: each teaching type's share of their positive hours.

    Many offerings have the same mix, so mixes are deduplicated before clustering.
    """
    hours = catalog.read("course_hours").filter(col("contact_hours") > 0)
    totals, num_types = _aggregate_hours(hours, ["course_year_id"])
    offerings = materialize(_compute_offering_mixes(totals), "offering-mixes")
    mixes = offerings.groupBy("mix").agg(count("*").alias("offerings"))
    assignments = _assign_clusters(
        _with_features(mixes, col("mix"), num_types), num_clusters, seed
    )
    assignments = _fill_empty_clusters(assignments, num_clusters)

    share = (col("contact_hours") / col("total_hours")).alias("share")
    shares = hours.join(offerings.join(assignments, "mix"), "course_year_id").select(
        "course_year_id", "total_hours", "cluster_id", "type_acronym", share
    )
    shares = materialize(shares, "shares")
    return _compute_centroid_distances(shares, _compute_centroids(shares, assignments))
