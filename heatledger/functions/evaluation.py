"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def evaluate_once(**columns: Column) -> Column:
    """Project named columns so that downstream filters reuse them rather than recompute them.

    Predicate pushdown inlines a projected expression into every filter that references it, which would parse the
    same string several times. Generator output is not inlined, so the columns are wrapped in a single-row generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly or in a loop."""
    return transform(array(value), func)[0]
