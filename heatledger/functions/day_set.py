"""Bitmap tracking which days of a date window a series covers, using one bit per day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array_max, expr, length, split

# Days per BIGINT. The sign bit is unused.
_BITS_PER_WORD = 63


class DayBitmap:
    """Expressions that aggregate observed dates into a bitmap and report which expected dates are missing.

    Each task emits a single row of a few BIGINT words per series, regardless of the number of readings.
    ``bitmap_col`` is the name of a column produced by :meth:`seen`; a null is treated as an empty bitmap.
    """

    def __init__(self, dates: Sequence[date]) -> None:
        self.dates = dates
        origin = min(dates, default=date(1970, 1, 1))
        self._origin = f"DATE '{origin}'"
        offsets = [(day - origin).days for day in dates]
        self._masks = [0] * (max(offsets, default=0) // _BITS_PER_WORD + 1)
        for offset in offsets:
            self._masks[offset // _BITS_PER_WORD] |= 1 << offset % _BITS_PER_WORD

    def seen(self, date_col: str = "date_value") -> Column:
        """Return an aggregate expression that builds the bitmap of observed dates."""
        bit_offsets = (
            f"datediff({date_col}, {self._origin}) - {index * _BITS_PER_WORD}"
            for index in range(len(self._masks))
        )
        words = (
            f"bit_or(if({bit} >= 0 AND {bit} < {_BITS_PER_WORD}, shiftleft(1L, {bit}), 0L))"
            for bit in bit_offsets
        )
        return expr(f"array({', '.join(words)})")

    def absent(self, bitmap_col: str) -> Column:
        """Return the missing dates as a sorted array."""
        date_arrays = (
            f"if({bits} = 0, array(), transform("
            f"filter(sequence(0, {_BITS_PER_WORD - 1}), bit -> getbit({bits}, bit) = 1), "
            f"bit -> date_add({self._origin}, {index * _BITS_PER_WORD} + bit)))"
            for index, bits in enumerate(self._absent_words(bitmap_col))
        )
        return expr(f"concat({', '.join(date_arrays)})")

    def absent_count(self, bitmap_col: str) -> Column:
        """Return the number of missing dates."""
        return expr(
            " + ".join(f"bit_count({bits})" for bits in self._absent_words(bitmap_col))
        )

    def longest_absence(self, bitmap_col: str) -> Column:
        """Return the length of the longest run of consecutive missing calendar days."""
        bit_strings = ", ".join(
            f"lpad(bin({bits}), {_BITS_PER_WORD}, '0')"
            for bits in reversed(self._absent_words(bitmap_col))
        )
        return length(array_max(split(expr(f"concat({bit_strings})"), "0+")))

    def _absent_words(self, bitmap_col: str) -> list[str]:
        return [
            f"({mask}L & ~coalesce({bitmap_col}[{index}], 0L))"
            for index, mask in enumerate(self._masks)
        ]
