"""Column expressions for heating and cooling degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from heatledger.codes import PLAUSIBLE_RANGES, STANDARD_BASE


def _clamp_to_zero(value: Column) -> Column:
    # ``greatest`` skips nulls, so it would turn a null into 0.
    return when(value < 0, 0.0).otherwise(value)


def heating_degrees(temp: Column, base: Column | float = STANDARD_BASE) -> Column:
    """Return the degrees below the base temperature: 0 if above it, null if either input is null."""
    return _clamp_to_zero(base - temp)


def cooling_degrees(temp: Column, base: Column | float = STANDARD_BASE) -> Column:
    """Return the degrees above the base temperature: 0 if below it, null if either input is null."""
    return _clamp_to_zero(temp - base)


def is_plausible_temperature(temp: Column) -> Column:
    """Check whether a temperature is physically possible, which excludes sentinel values such as 999.9 and -99.9."""
    return temp.between(*PLAUSIBLE_RANGES["temp"])
