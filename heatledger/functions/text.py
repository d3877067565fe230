"""Column expressions for parsing numbers from free text and formatting them as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    substring_index,
    when,
)

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def extract_first_number(text: Column | str) -> Column:
    """Extract the first number from free text: 60.5 for ``60.5°F``, 62 for ``62,5``, null without ASCII digits."""
    return regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double")


def format_decimal(number: Column) -> Column:
    """Format a double as its shortest string with at least one decimal place and no exponent: ``12.0``, ``-0.0004``."""
    text = number.cast("string")
    digits = regexp_replace(text, r"^-|\.|0*E.*", "")
    decimal_pos = substring_index(text, "E", -1).cast("int") + 1
    small_text = concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
    padded = concat(digits, repeat(lit("0"), decimal_pos + 1 - length(digits)))
    large_text = overlay(padded, lit("."), decimal_pos + 1, 0)
    sign = when(number < 0, "-").otherwise("")
    fixed_point = concat(sign, when(decimal_pos <= 0, small_text).otherwise(large_text))
    return when(text.contains("E"), fixed_point).otherwise(text)
