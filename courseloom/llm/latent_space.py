"""Single-pass latent semantic analysis (LSA) of a full corpus.

Each text is represented as a vector of hashed terms, weighted by inverse document frequency (IDF).
Its latent vector is its projection onto the top singular vectors of the corpus (Deerwester et al.,
1990). These are computed from a randomized sketch of the term co-occurrence matrix (Tropp et al.,
"Fixed-rank approximation of a positive-semidefinite matrix from streaming data", 2017). The sketch
is an integer sum over the documents, so it does not depend on how Spark partitions the data.
"""

import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courseloom.llm.corpus import ensure_parallelism, text_or_empty
from courseloom.llm.tasks import (
    WordCache,
    cache_per_worker,
    split_words,
    iter_text_slices,
)

# Vectors are quantized to integers with roughly this L2 norm, so float32 products are exact.
QUANTIZATION_SCALE = 2**11

# Number of features per term type: words, word shape bigrams and repetition distances.
_WORD_TERMS = 1536
_SHAPE_TERMS = 504
_FARTHEST_REPEAT = 8
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _FARTHEST_REPEAT

# Word shapes preserve punctuation, so "Hello!!" and "Bye!!" both map to "Aa!!".
_WORD_SHAPE_PATTERNS = {r"[\p{Ll}\p{Lo}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "0"}

_TEXT_BATCH_SIZE = 512
_PROBES_PER_DIMENSION = 3


def _hashes(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(map(zlib.crc32, encoded.dictionary.to_numpy(False)), np.int64)
    return hashes[encoded.indices.to_numpy()]


def _encode_word_features(words: pa.Array) -> pa.Array:
    """Pack each word's shape hash and the feature index of its normalized form into one integer."""
    shapes = words
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    normalized = pc.utf8_lower(pc.ascii_trim(words, string.punctuation))
    return pa.array(_hashes(shapes) * _WORD_TERMS + _hashes(normalized) % _WORD_TERMS)


class TermVectorizer:
    """Converts texts to term vectors holding the square root of each term's relative frequency."""

    def __init__(self):
        self._described = WordCache(_encode_word_features, most_bytes=8 * 2**20)

    def blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield term vectors in batches. A text with no words gets the zero vector."""
        for text_slice in iter_text_slices(texts):
            text_indices, terms = self._terms(split_words(text_slice))
            for start in range(0, len(text_slice), _TEXT_BATCH_SIZE):
                num_rows = min(_TEXT_BATCH_SIZE, len(text_slice) - start)
                low, high = np.searchsorted(text_indices, [start, start + num_rows])
                flat_indices = (text_indices[low:high] - start) * (
                    NUM_TERMS + 1
                ) + terms[:, low:high]
                counts = np.bincount(
                    flat_indices.ravel(), minlength=num_rows * (NUM_TERMS + 1)
                )
                counts = counts.reshape(num_rows, -1)[:, :NUM_TERMS]
                yield np.rint(
                    QUANTIZATION_SCALE
                    * np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))
                )

    def _terms(self, word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its feature index for each term type.

        The repetition index is the sentinel ``NUM_TERMS`` if the word does not repeat a nearby word.
        """
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        words = word_lists.flatten()
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        shape_hashes, word_terms = np.divmod(
            self._described(encoded.dictionary).to_numpy(), _WORD_TERMS
        )

        shape_bigrams = shape_hashes[word_ids]
        shape_bigrams[1:] += (shape_bigrams[:-1] >> 8) * (
            text_indices[1:] == text_indices[:-1]
        )
        repeat_terms = np.full(len(words), NUM_TERMS)
        word_keys = text_indices * len(words) + word_ids
        for distance in range(_FARTHEST_REPEAT, 0, -1):
            repeat_terms[distance:][word_keys[distance:] == word_keys[:-distance]] = (
                NUM_TERMS - distance
            )
        return text_indices, np.stack(
            [
                word_terms[word_ids],
                _WORD_TERMS + shape_bigrams % _SHAPE_TERMS,
                repeat_terms,
            ]
        )


def _random_projection_matrix(num_columns: int) -> np.ndarray:
    return np.random.RandomState(0).choice([-1.0, 1.0], (NUM_TERMS, num_columns))


def _compute_sketch(
    batches: Iterator[pa.RecordBatch], reader: Callable[[], TermVectorizer], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's document count, document frequency and sketch row for each term."""
    random_matrix = _random_projection_matrix(width)
    sums = np.zeros((NUM_TERMS, 2 + width), np.int64)
    for block in (
        block for batch in batches for block in reader().blocks(batch["text"])
    ):
        sums[:, 0] += len(block)
        sums[:, 1] += np.count_nonzero(block, axis=0)
        sums[:, 2:] += (block.T @ (block @ random_matrix)).astype(np.int64)
    if sums.any():
        yield pa.record_batch({"term": np.arange(NUM_TERMS), "sums": list(sums)})


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model. ``projection`` is a terms-by-dimensions matrix that includes the IDF weights."""

    projection: np.ndarray

    @classmethod
    def of(cls, documents: DataFrame, dimensions: int) -> "LatentSpace":
        """Fit on the full text of every row, collecting only one small row per term to the driver."""
        width = _PROBES_PER_DIMENSION * dimensions
        get_vectorizer = cache_per_worker(documents.sparkSession, TermVectorizer)
        texts = ensure_parallelism(documents).select(text_or_empty().alias("text"))
        sketch_partition = partial(_compute_sketch, reader=get_vectorizer, width=width)
        by_term = texts.mapInArrow(
            sketch_partition, "term bigint, sums array<bigint>"
        ).groupBy("term")
        totals = by_term.agg(
            *[expr(f"sum(sums[{column}])") for column in range(2 + width)]
        )
        sums = np.zeros((NUM_TERMS, 2 + width))
        for term, *row in totals.collect():
            sums[term] = row

        idf = 1 + np.log((1 + sums[:, :1]) / (1 + sums[:, 1:2]))
        eigenvalues, eigenvectors = np.linalg.eigh(
            _random_projection_matrix(width).T @ sums[:, 2:]
        )
        stable_mask = eigenvalues > 1e-9 * eigenvalues[-1]
        factor = sums[:, 2:] @ (
            eigenvectors[:, stable_mask] / np.sqrt(eigenvalues[stable_mask])
        )
        singular_vectors, *_ = np.linalg.svd(idf * factor, full_matrices=False)
        return cls(idf * singular_vectors[:, :dimensions])

    def vectors(self, term_vectors: np.ndarray) -> np.ndarray:
        """Project term vectors to latent vectors with norm ``QUANTIZATION_SCALE`` or zero."""
        latent = term_vectors @ self.projection
        norms = np.linalg.norm(latent, axis=1, keepdims=True)
        return np.rint(QUANTIZATION_SCALE * latent / norms.clip(1e-3)).astype(
            np.float32
        )
