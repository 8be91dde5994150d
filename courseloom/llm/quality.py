"""Score document quality with a k-nearest-neighbours (k-NN) classifier.

Texts are compared by the cosine similarity of their latent-semantic vectors. The labelled vectors
are broadcast, and every document is compared with all of them in batches. The search is exact and
uses no index. Documents are scored within their partitions, so the search needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, lit

from courseloom.llm.corpus import sample_labelled_texts, ensure_parallelism
from courseloom.llm.latent_space import QUANTIZATION_SCALE, LatentSpace, TermVectorizer
from courseloom.llm.tasks import cache_per_worker

THRESHOLD = 0.5

_PRODUCTS_AT_ONCE = 2**21


def predict_knn(
    queries: np.ndarray, train_vectors: np.ndarray, labels: np.ndarray, count: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each query's ``count`` nearest training vectors.

    Ties with the last neighbour are included, and neighbours with non-positive similarity are
    excluded. A query with no neighbours gets the mean of all labels, or 0.5 if there are no labels.
    """
    if not len(train_vectors):
        return np.full(len(queries), 0.5)
    scores = np.full(len(queries), labels.mean())
    kth = max(len(train_vectors) - count, 0)
    batch_size = max(_PRODUCTS_AT_ONCE // len(train_vectors), 1)
    for offset in range(0, len(queries), batch_size):
        dot_products = queries[offset : offset + batch_size] @ train_vectors.T
        cutoffs = np.partition(dot_products, kth, axis=1)[:, kth : kth + 1].clip(1)
        rows, neighbours = np.divmod(
            np.flatnonzero(dot_products >= cutoffs), len(train_vectors)
        )
        cosines = dot_products[rows, neighbours].astype(float) / QUANTIZATION_SCALE**2
        weight_sums = np.bincount(rows, cosines)
        label_sums = np.bincount(rows, cosines * labels[neighbours])
        matched_rows = np.flatnonzero(weight_sums)
        scores[offset + matched_rows] = (
            label_sums[matched_rows] / weight_sums[matched_rows]
        )
    return scores


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model of distinct training vectors (``voters``) and their mean 0/1 ``labels``."""

    space: LatentSpace
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Score the full text from 0 to 1 with :func:`predict_knn`, independently of other rows."""
        n_neighbours = self.neighbours

        def build_scorer(
            projection: np.ndarray, train_vectors: np.ndarray, labels: np.ndarray
        ) -> Callable:
            vectorizer = TermVectorizer()
            space = LatentSpace(projection)
            return lambda texts: [
                predict_knn(space.vectors(terms), train_vectors, labels, n_neighbours)
                for terms in vectorizer.blocks(texts)
            ]

        get_scorer = cache_per_worker(
            spark, build_scorer, self.space.projection, self.voters, self.labels
        )

        @arrow_udf("double")
        def predict_scores(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([[], *get_scorer()(texts)]))

        return predict_scores(coalesce(text, lit("")))


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    most_labelled: int = 20_000,
    dimensions: int = 32,
    n_neighbours: int = 9,
) -> QualityModel:
    """Fit the latent space on all documents and embed the labelled ones as the k-NN training set.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). At most ``most_labelled`` ids are sampled by
    hash; their vectors are collected and broadcast, at four bytes per dimension. Identical vectors
    are deduplicated and their labels averaged, so duplicates carry no extra weight. Null labels and
    ids are ignored, and a document with several labels is positive if any of them is 1.
    """
    space = LatentSpace.of(documents, dimensions)
    get_vectorizer = cache_per_worker(documents.sparkSession, TermVectorizer)

    @arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        vectors = [
            row
            for terms in get_vectorizer().blocks(texts)
            for row in space.vectors(terms)
        ]
        return pa.array(vectors, pa.list_(pa.float32()))

    labelled = sample_labelled_texts(documents, labels, "quality", most_labelled)
    embedded = labelled.select(embed("text").alias("vector"), col("label").cast("int"))
    train_set = embedded.groupBy("vector").agg(avg("label").alias("label")).toArrow()
    vectors = pc.list_flatten(train_set["vector"]).to_numpy()
    vectors = vectors.reshape(len(train_set), space.projection.shape[1])
    order = np.lexsort([train_set["label"].to_numpy(), *vectors.T])
    return QualityModel(
        space, vectors[order], train_set["label"].to_numpy()[order], n_neighbours
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) for each row, including duplicates.

    Null or blank text has no neighbours and gets the mean training label. Each text is processed
    whole and must fit in task memory. Empty input returns no rows.
    """
    score = model.score(documents.sparkSession, col("text")).alias("score")
    scored = ensure_parallelism(documents).select("doc_id", score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that score at least ``THRESHOLD``, preserving the input schema."""
    return ensure_parallelism(documents).filter(
        model.score(documents.sparkSession, col("text")) >= THRESHOLD
    )
