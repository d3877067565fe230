"""Bloom filtering to exclude non-matching rows before a shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, get

_BITS_PER_KEY = 12
_WORDS_PER_BLOCK = 16

# Caps the filter at 32 MB. Additional keys only send more false positives to the exact join that follows.
_MAX_BLOCKS = 2**18


@dataclass(frozen=True)
class BloomFilter:
    """A size-bounded blocked Bloom filter, stored as a broadcast table. Each key sets three bits in one word of a block.

    It has no false negatives and few false positives, and rows with equal keys get the same result. If broadcast
    joins are disabled for the session, all rows pass.

    Attributes:
        keys: Key columns, named after the columns they match. Duplicates are allowed.
        count: Approximate number of keys.
    """

    keys: DataFrame
    count: int

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key."""
        return self.split(df)[0]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into :meth:`candidates` and non-matches. Each output recomputes ``df`` from its last shuffle."""
        if df.sparkSession._jconf.autoBroadcastJoinThreshold() < 0:
            return df, df.limit(0)
        block_index, word_index, bit_mask = self._address()
        hashed = self._hashed(df).withColumn("sieve_block", block_index)
        probed = hashed.join(broadcast(self._blocks()), "sieve_block", "left")
        might_match = (
            get("sieve_words", word_index).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
        )
        return probed.filter(might_match).select(*df.columns), probed.filter(
            ~might_match
        ).select(*df.columns)

    def _hashed(self, df: DataFrame) -> DataFrame:
        key_sql = ", ".join(
            f"try_cast({name} AS {dtype})" for name, dtype in self.keys.dtypes
        )
        return df.withColumn("sieve_hash", expr(f"xxhash64({key_sql})"))

    def _address(self) -> tuple[Column, Column, Column]:
        """Derive a key's block index, word index and bit mask from disjoint bit ranges of its hash."""
        num_blocks = min(
            _MAX_BLOCKS,
            1 << (self.count * _BITS_PER_KEY // (64 * _WORDS_PER_BLOCK)).bit_length(),
        )

        def extract_bits(shift: int, num_values: int) -> str:
            return f"int(shiftright(sieve_hash, {shift}) & {num_values - 1})"

        bit_mask = " | ".join(
            f"shiftleft(1L, {extract_bits(shift, 64)})" for shift in (0, 6, 12)
        )
        return (
            expr(extract_bits(32, num_blocks)),
            expr(extract_bits(18, _WORDS_PER_BLOCK)),
            expr(bit_mask),
        )

    def _blocks(self) -> DataFrame:
        words_sql = ", ".join(
            f"bit_or(if(word = {word_index}, bits, 0L))"
            for word_index in range(_WORDS_PER_BLOCK)
        )
        key_positions = (
            self._hashed(self.keys)
            .select(*self._address())
            .toDF("sieve_block", "word", "bits")
        )
        return key_positions.groupBy("sieve_block").agg(
            expr(f"array({words_sql}) AS sieve_words")
        )
