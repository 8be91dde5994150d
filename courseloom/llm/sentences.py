"""Split texts into sentences and normalize them into the symbols used by the string kernel.

A symbol is a lowercase letter, or a single ``SEPARATOR`` that replaces any run of other characters.
For example, "You, I.d.i.o.t!" becomes " you i d i o t ". Texts are never truncated.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, split

from courseloom.llm.tasks import sizes_to_offsets, concat_ranges

SEPARATOR = ord(" ")
PADDING = 0


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SEPARATOR
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def as_text(symbols: np.ndarray) -> str:
    return symbols.astype("<u4").tobytes().decode("utf-32-le")


def encode_texts(texts: Sequence[str], margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the offsets of the text boundaries.

    Each text begins and ends with a separator, and is followed by ``margin`` ``PADDING`` symbols.
    """
    code_points = to_code_points("".join(f" {text} {' ' * margin}" for text in texts))
    offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64) + 2 + margin)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = 1
    lookup[lookup > 0] = [
        _normalize_character(chr(code)) for code in np.flatnonzero(lookup)
    ]

    symbols = lookup[code_points]
    symbols[concat_ranges(offsets[1:] - margin, np.full(len(texts), margin))] = PADDING
    repeated = (
        np.flatnonzero((symbols[1:] == SEPARATOR) & (symbols[:-1] == SEPARATOR)) + 1
    )
    return np.delete(symbols, repeated), offsets - np.searchsorted(repeated, offsets)


def split_normalized_sentences(text: Column) -> Column:
    """Split text into normalized sentences and lines.

    A period after a single letter does not end a sentence.
    """

    @arrow_udf("array<string>")
    def normalize_sentences(texts: pa.Array) -> pa.Array:
        def normalize(sentences: pa.ListScalar) -> list[str]:
            return as_text(encode_texts(sentences.as_py(), margin=1)[0]).split(
                chr(PADDING)
            )[:-1]

        return pa.array(map(normalize, texts), pa.list_(pa.string()))

    return normalize_sentences(split(text, r"\n|(?<=\S\S[.!?])\s"))
