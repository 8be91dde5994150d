"""Derive sentence-level toxicity labels from text-level labels.

Every sentence of a clean text is labelled clean. A toxic text's label is attributed to the words or
phrases (*passages*) that best explain it, scored by their log-odds of appearing in toxic texts.
Sentences containing those passages are labelled toxic; the text's other sentences stay unlabelled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    length,
    lit,
    log,
    percentile,
    row_number,
    sequence,
    size,
    split,
    substring,
    transform,
    trim,
    xxhash64,
)

from courseloom.llm.sentences import split_normalized_sentences
from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.workspace import materialize, materialize_with_metrics

PHRASE_WORDS = (2, 3, 4)

# Words that share a substring of this length pool their counts, which helps with rare words.
_STEM_LENGTH = 5
# Smoothing pseudo-count: score each passage as if it appeared in this many extra clean texts.
_UNCERTAINTY_PENALTY = 3
# Margin by which a passage's log-odds must exceed the prior, which depends on the class balance.
_CANDIDATE_SCORE_MARGIN = 1.0
# Skip phrase mining for texts that contain a word whose log-odds exceed the prior by this margin.
_CONFIDENT_SCORE_MARGIN = 3.5
# A selected passage must reach this fraction of the 10th percentile of per-text top scores.
_MIN_TYPICAL_SCORE_RATIO = 0.6


def _uses(sentences: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode sentences into word n-grams, returning ``example``, ``toxic`` and ``passage``."""

    def build_ngrams(n: int) -> Column:
        if n == 1:
            return col("words")
        slices = transform("words", lambda _, index: F.slice("words", index + 1, n))
        ngrams = F.filter(slices, lambda ngram: size(ngram) == n)
        return transform(ngrams, lambda ngram: array_join(ngram, " "))

    tokenized = sentences.withColumn("words", split(trim("sentence"), " "))
    passage = explode(concat(*map(build_ngrams, ngram_sizes))).alias("passage")
    return tokenized.select("example", "toxic", passage)


def _count_by_passage(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("passage").agg(
        count_if("toxic").alias("bad"), count("*").alias("all")
    )


def _compute_word_log_odds(occurrences: DataFrame) -> DataFrame:
    """Return the smoothed toxicity log-odds of words that occur mostly in toxic examples."""
    starts = sequence(lit(1), greatest(length("passage") - _STEM_LENGTH + 1, lit(1)))
    stems = transform(starts, lambda start: substring("passage", start, _STEM_LENGTH))
    feature = explode(array_union(stems, array(concat("passage", lit(" ")))))
    features = materialize(_count_by_passage(occurrences), "words").withColumn(
        "sign", feature
    )

    feature_rates = aggregate_for_skew_join(
        features, ["sign"], share=F.sum("bad") / (F.sum("all") + _UNCERTAINTY_PENALTY)
    )
    by_word = (
        features.filter("2 * bad > all")
        .join(feature_rates, "sign")
        .groupBy("passage", "bad", "all")
    )
    toxic_rate = (col("bad") + _UNCERTAINTY_PENALTY * F.max("share")) / (
        col("all") + _UNCERTAINTY_PENALTY
    )
    return by_word.agg(log(toxic_rate / (1 - toxic_rate)).alias("guilt")).select(
        "passage", "guilt"
    )


def _find_candidate_passages(sentences: DataFrame) -> DataFrame:
    """Return each toxic ``example`` with every ``passage`` in it that scores well above the prior."""
    prior_odds = (count_if("toxic") + 1) / (count_if(~col("toxic")) + 1)
    words, word_metrics = materialize_with_metrics(
        _uses(sentences, [1]).distinct(), "uses", chance=log(prior_odds)
    )
    is_candidate = col("guilt") > max(
        0, word_metrics["chance"] + _CANDIDATE_SCORE_MARGIN
    )
    scored_words = words.filter("toxic").join(
        _compute_word_log_odds(words).filter(is_candidate), "passage"
    )
    candidate_words = materialize(scored_words, "suspects")

    confident_words = candidate_words.filter(
        col("guilt") > max(0, word_metrics["chance"]) + _CONFIDENT_SCORE_MARGIN
    )
    unexplained = sentences.filter("toxic").join(confident_words, "example", "anti")
    frequent_phrases = _count_by_passage(
        _uses(unexplained, PHRASE_WORDS).distinct()
    ).filter(col("bad") > _UNCERTAINTY_PENALTY)
    frequent_phrases, phrase_metrics = materialize_with_metrics(
        frequent_phrases.select("passage"), "phrases", any=count("*")
    )
    if not phrase_metrics["any"]:
        return candidate_words
    phrases = (
        _uses(sentences, PHRASE_WORDS)
        .join(frequent_phrases, "passage", "semi")
        .distinct()
    )
    phrases = materialize(phrases, "phrase-uses")
    log_odds = log(col("bad") / (col("all") - col("bad") + _UNCERTAINTY_PENALTY)).alias(
        "guilt"
    )
    candidate_phrases = (
        _count_by_passage(phrases).select("passage", log_odds).filter(is_candidate)
    )
    return candidate_words.unionByName(
        phrases.filter("toxic").join(candidate_phrases, "passage")
    )


def label_sentences(texts: DataFrame, max_passages_per_text: int) -> DataFrame:
    """Convert ``text`` and ``label`` to a normalized ``sentence``, ``toxic`` and the toxic ``passage``.

    At most ``max_passages_per_text`` passages are selected per text; otherwise a text with many
    near-duplicates would have all its rare words marked toxic. Every sentence of the text that
    contains a selected passage is returned.
    """
    sentences = texts.select(
        xxhash64("text", "label").alias("example"),
        col("label").alias("toxic"),
        explode_outer(split_normalized_sentences(col("text"))).alias("sentence"),
    )
    sentences = materialize(sentences.filter(col("sentence") != " "), "sentences")

    order = desc("guilt"), desc(length("passage")), "passage"
    rank_window = Window.partitionBy("example").orderBy(*order)
    ranked = _find_candidate_passages(sentences).withColumn(
        "rank", row_number().over(rank_window)
    )
    top_passages = materialize(
        ranked.filter(col("rank") <= max_passages_per_text), "accused"
    )
    (p10_score,) = top_passages.filter("rank = 1").agg(percentile("guilt", 0.1)).first()
    selected = top_passages.filter(
        col("guilt") >= _MIN_TYPICAL_SCORE_RATIO * (p10_score or 0)
    )

    contains_passage = col("sentence").contains(concat(lit(" "), "passage", lit(" ")))
    toxic = sentences.join(selected.select("example", "passage"), "example").filter(
        contains_passage
    )
    clean = sentences.filter("NOT toxic")
    return toxic.unionByName(clean, allowMissingColumns=True).drop("example").distinct()
