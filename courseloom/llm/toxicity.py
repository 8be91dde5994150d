"""Score toxicity with a support vector machine (SVM) on a subsequence string kernel.

The SVM scores a sliding window of about twenty characters centered on each character of a text, and
the text gets the maximum window score. With Nyström landmarks the model is linear in the windows'
subsequences, so all windows of a text are scored in a single pass.

Training uses labelled sentences. Positive examples are the windows around the passage identified as
toxic in each toxic sentence, and negative examples are all windows of the clean sentences. There
are far too many negatives to fit on, so training uses hard negative mining: Spark searches all of
them for those the current model scores highest and adds these to the training set.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    exp,
    greatest,
    instr,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    substring,
)

from courseloom.llm.corpus import sample_labelled_texts, ensure_parallelism
from courseloom.llm.sentence_labels import label_sentences
from courseloom.llm.sentence_svm import BIAS, Coefficients, IncrementalSvm, WindowScorer
from courseloom.llm.sentences import PADDING, as_text, to_code_points
from courseloom.llm.string_kernel import WINDOW_RADIUS, WINDOW_WIDTH
from courseloom.llm.tasks import cache_per_worker, iter_text_slices
from courseloom.workspace import materialize

THRESHOLD = 0.5

# Maps the SVM's target margin of 1 to a score of 0.95.
_SIGMOID_SLOPE = 3.0
# Clean windows that violate the margin by no more than this are not worth adding.
_MARGIN_TOLERANCE = 0.05
_NEW_CLEAN_LANDMARKS = 256
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark passages and their coefficients. An empty model classifies every text as clean."""

    coefficients: Coefficients

    def worst(self, spark: SparkSession, text: Column) -> Column:
        """Return the text's highest-scoring normalized ``window`` and its ``margin``.

        A margin of 0 or more means the text is toxic.
        """
        get_scorer = cache_per_worker(spark, WindowScorer, self.coefficients)

        def score_slice(texts: pa.Array) -> pa.Array:
            margins, windows = get_scorer().worst(texts.to_pylist())
            window_texts = pa.array(map(as_text, windows), pa.string())
            return pa.StructArray.from_arrays(
                [margins, window_texts], ["margin", "window"]
            )

        @arrow_udf("margin double, window string")
        def scan_windows(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(score_slice, iter_text_slices(texts, _SLICE_BYTES)))
            )

        return scan_windows(coalesce(text, lit("")))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Map the margin to a score from 0 to 1. Nulls and texts without letters score about 0.05."""
        return 1 / (1 + exp(-_SIGMOID_SLOPE * self.worst(spark, text)["margin"]))


def _build_toxic_windows(sentences: DataFrame) -> DataFrame:
    """Build the ``window`` around each ``passage`` and around a copy with its letters spaced out.

    The copies are virtual examples (Schölkopf et al., 1996), which teach the model that spacing
    does not change meaning.
    """
    spaced = regexp_replace(replace("passage", lit(" ")), "(.)", "$1 ")
    virtual_examples = sentences.select(rtrim(spaced), concat(lit(" "), spaced))

    # Subsequences count at their start, so center the window slightly before the passage's midpoint.
    delimited = concat(lit(" "), "passage", lit(" "))
    center = instr("sentence", delimited) + greatest(length(delimited) / 2 - 2, lit(0))
    padded = concat(
        lit(chr(PADDING) * WINDOW_RADIUS), "sentence", lit(chr(PADDING) * WINDOW_WIDTH)
    )
    window = substring(padded, center.cast("int"), WINDOW_WIDTH).alias("window")
    examples = sentences.select("passage", "sentence").union(virtual_examples)
    return examples.select(window, "passage").distinct()


def _to_symbol_matrix(windows: Iterable[str]) -> np.ndarray:
    return to_code_points("".join(windows)).reshape(-1, WINDOW_WIDTH)


def _most_common_passages(
    passages: Iterable[str], limit: int | None = None
) -> list[str]:
    return [passage for passage, _ in Counter(passages).most_common(limit)]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 5_000,
    passages_per_text: int = 3,
    mining_rounds: int = 4,
    sentences_per_round: int = 2_000,
    tolerance: float = 0.05,
    max_landmarks: int = 4_096,
) -> ToxicityModel:
    """Train a model using only ``labels`` (``doc_id``, ``toxic``) and the texts of those documents.

    The model is fitted on at most ``documents_per_label`` ids per label, sampled by hash so that
    runs are reproducible. Each toxic label is attributed to at most ``passages_per_text`` words or
    phrases, and all of the text's sentences that contain them are used for training. The driver
    collects one window for each of those sentences, and for up to ``sentences_per_round`` clean
    sentences in each of the ``mining_rounds``.

    Passages are added as landmarks until none has more than ``tolerance`` of its squared norm
    outside the landmarks' span. If a kernel view would need more than ``max_landmarks``, all
    sentences are still used, with a coarser kernel approximation.

    Null labels and ids are ignored, texts are deduplicated, and a document with several labels is
    toxic if any of them is. If no passage distinguishes toxic texts from clean ones, or either
    class is missing, all texts get the same score, which is below the threshold.
    """
    spark = documents.sparkSession
    texts = sample_labelled_texts(
        documents, labels, "toxic", documents_per_label, per_label=True
    )
    num_partitions = spark.sparkContext.defaultParallelism
    sentences = materialize(
        label_sentences(texts, passages_per_text).repartition(num_partitions),
        "labelled",
    )
    toxic_examples = sorted(_build_toxic_windows(sentences.filter("toxic")).collect())
    clean_sentences = sentences.filter("NOT toxic")
    if not toxic_examples or clean_sentences.isEmpty():
        return ToxicityModel([])

    windows, passages = zip(*toxic_examples)
    svm = IncrementalSvm(tolerance, max_landmarks)
    svm.add(_to_symbol_matrix(windows), _most_common_passages(passages), toxic=True)
    model = ToxicityModel(svm.fit())
    for _ in range(mining_rounds):
        top_windows = clean_sentences.select(
            model.worst(spark, col("sentence")).alias("worst")
        ).select("worst.*")
        hard_negatives = (
            top_windows.distinct()
            .sort(desc("margin"), "window")
            .take(sentences_per_round)
        )
        windows = _to_symbol_matrix(
            window
            for margin, window in hard_negatives
            if margin > BIAS + _MARGIN_TOLERANCE
        )
        if not len(windows):
            break
        negative_passages = WindowScorer(model.coefficients).culprits(windows)
        svm.add(
            windows,
            _most_common_passages(negative_passages, _NEW_CLEAN_LANDMARKS),
            toxic=False,
        )
        model = ToxicityModel(svm.fit())
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 or 0) for every row, including duplicates.

    A null text is treated as empty and is not toxic. Texts of any length are scanned in full, but
    each must fit in a task's memory. An empty input returns no rows.
    """
    score = model.score(documents.sparkSession, col("text")).alias("score")
    scored = ensure_parallelism(documents).select("doc_id", score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below the threshold, preserving the input columns."""
    return ensure_parallelism(documents).filter(
        model.score(documents.sparkSession, col("text")) < THRESHOLD
    )
