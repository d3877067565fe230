"""Splitting texts into words, as a column expression and for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, replace, split

from heatledger.llm.arrays import iter_batch_slices, lengths_to_offsets, ranges

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column) -> Column:
    """The words of a text as an array; a null text has none. Splitting at one character needs no regex engine."""
    spaced = reduce(
        lambda own, space: replace(own, lit(space), lit(" ")), "\t\n\v\f\r", text
    )
    return array_remove(split(coalesce(spaced, lit("")), " "), "")


def iter_text_batches(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Whole texts in batches small enough to bound a task's working memory. Nulls become empty."""
    texts = texts.fill_null("")
    for rows in iter_batch_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes):
        yield texts[rows]


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive hashes, by starting position."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, dtype=np.uint64)
    for step in range(length):
        combined += hashes[step : step + count]
        combined *= _ODD_MULTIPLIER
    return combined ^ (combined >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end. A position is an index into ``values``.

    Attributes:
        values: The words as bytes.
        offsets: The position of each text's first word, followed by the number of all words.
    """

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        texts = texts.cast(pa.large_string()).fill_null("")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            lists.flatten().view(pa.large_binary()),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def window_starts(self, length: int) -> np.ndarray:
        """The positions at which ``length`` consecutive words of one text start."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
        """Stretches of words, each joined by single spaces."""
        lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self.values.take(ranges(starts, lengths))
        )
        return pc.binary_join(lists, pa.scalar(b" ", pa.large_binary()))
