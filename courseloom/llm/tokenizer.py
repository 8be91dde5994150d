"""Encode texts as token ids in Spark tasks, using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from courseloom.llm.tasks import (
    WordCache,
    iter_batch_ranges,
    sizes_to_offsets,
    cache_per_worker,
    iter_text_slices,
)

_CHARS_PER_CALL = 2048
_WHITESPACE_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 3\r\nkinds\vof .\f. \u0301gaps "


def _discards_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits on all ASCII whitespace and discards it."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(
        token.split() != [token] for token in added_tokens
    ):
        return False
    return pre_tokenize(_WHITESPACE_PROBE_TEXT) == list(
        chain.from_iterable(map(pre_tokenize, _WHITESPACE_PROBE_TEXT.split()))
    )


class Encoder:
    """Encode texts without truncation, caching ids per word if words are tokenized independently."""

    def __init__(self, tokenizer_json: str, end_id: int, parse_special: bool):
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special
        self._words = (
            WordCache(self._word_ids) if _discards_whitespace(self._tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each slice of the texts.

        The end id is appended to each text and included in its count.
        """
        for text_slice in iter_text_slices(texts):
            if self._words:
                words = pc.ascii_split_whitespace(text_slice.cast(pa.string()))
                ids = self._words(words.flatten())
                offsets = ids.offsets.to_numpy()[words.offsets.to_numpy()]
            else:
                ids_per_text = (self._encoding(text.as_py()).ids for text in text_slice)
                ids = pa.array(ids_per_text, pa.list_(pa.uint32()))
                offsets = ids.offsets.to_numpy()
            yield np.insert(ids.values.to_numpy(), offsets[1:], self._end_id), np.diff(
                offsets
            ) + 1

    def _encoding(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, using token start offsets to map the ids back to each word."""
        widths = pc.utf8_length(words).to_numpy() + 1
        ids, counts = [], []
        for low, high in iter_batch_ranges(widths, _CHARS_PER_CALL):
            encoding = self._encoding(
                " ".join(words[low:high].to_numpy(zero_copy_only=False))
            )
            starts = np.fromiter(
                map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
            )
            counts.append(
                np.diff(np.searchsorted(starts, sizes_to_offsets(widths[low:high])))
            )
            ids.append(np.array(encoding.ids, np.uint32))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document id.

    With ``parse_special`` disabled, special token strings in the input are encoded as ordinary
    text, so that a document cannot inject an end id.
    """

    path: str
    end_id: int
    parse_special: bool = True

    @classmethod
    def named(cls, name: str, end_id: int, parse_special: bool = True) -> "Vocabulary":
        """Create a vocabulary from a file under the ``TOKENIZER_DIR`` environment variable's path."""
        return cls(
            os.path.join(os.environ["TOKENIZER_DIR"], name), end_id, parse_special
        )

    def id_bits(self) -> int:
        """Return the minimum bit width that fits every token id."""
        ids = Tokenizer.from_file(self.path).get_vocab().values()
        return max(1, self.end_id, *ids).bit_length()

    def encoder(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a getter that tasks call to obtain their worker's cached encoder.

        The tokenizer is broadcast, so executors do not need access to the file.
        """
        tokenizer_json = Tokenizer.from_file(self.path).to_str()
        return cache_per_worker(
            spark, Encoder, tokenizer_json, self.end_id, self.parse_special
        )
