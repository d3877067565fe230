"""Mix sources to target weights using Poisson resampling.

A source's sampling *rate* is the mean number of copies per document needed to reach its target weight. Each
document's copy count is sampled independently from a Poisson distribution with that mean, so sampling never sorts,
ranks or collects a source. The sample is derived from a hash of the document, so the mix is deterministic across
reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    create_map,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from heatledger.functions.evaluation import evaluate_once
from heatledger.llm.rows import restore_columns, stash_columns, salt_duplicate_keys
from heatledger.operators.joins import join_lookup
from heatledger.sources.workspace import materialize

# Larger means are split into equal parts and sampled separately. The sum is still Poisson distributed, and splitting
# keeps exp(-mean) far from underflow and lets multiple tasks generate the copies of one document.
_MEAN_PER_PART = 32


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``. Supports means up to 700."""

    def accumulate(acc: Column, count: Column) -> Column:
        mass = acc.mass * mean / count
        quantile = acc.passed + (acc.left >= 0).cast("long")
        return struct(
            mass.alias("mass"),
            (acc.left - mass).alias("left"),
            quantile.alias("passed"),
        )

    # The tail probability beyond this count is smaller than double precision can resolve.
    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 10).cast("int"))
    initial = struct(
        exp(-mean).alias("mass"),
        (probability - exp(-mean)).alias("left"),
        expr("0L").alias("passed"),
    )
    return aggregate(counts, initial, accumulate, lambda acc: acc.passed)


def _source_key(source: Column) -> Column:
    """Return a null-safe join key for the source."""
    return to_json(array(source.cast("string")))


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    scale: float = 1.0,
) -> DataFrame:
    """Compute the size (``chars``), share of the mix (``target_weight``) and sampling ``rate`` of each ``source``.

    Args:
        weights: Relative weights by source, measured in characters. Unlisted sources get zero weight. The weight of
            a source that is missing from the input or has no text is redistributed to the others.
        exponent: If ``weights`` is omitted, each source is weighted by its character count raised to this power:
            1 preserves the input proportions, and 0 weights all sources equally.
        scale: Expected character count of the output, as a multiple of the input's.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (exponent, scale, *(weights or {}).values())
    ):
        raise ValueError("weights, exponent and scale must be finite and not negative")
    source, chars = col("source"), col("chars")
    source_sizes = docs.groupBy(source.cast("string").alias("source")).agg(
        F.sum(length("text")).alias("chars")
    )
    if weights is None:
        weight = F.pow(chars, exponent)
    else:
        map_args = [
            lit(item)
            for name, value in weights.items()
            if name is not None
            for item in (name, float(value))
        ]
        weight = when(source.isNull(), float(weights.get(None, 0)))
        weight = (
            weight.otherwise(try_element_at(create_map(*map_args), source))
            if map_args
            else weight
        )
    source_weights = source_sizes.withColumn("weight", when(chars > 0, weight)).fillna(
        0, ["chars", "weight"]
    )
    source_weights = materialize(source_weights, "sources")
    total_chars, total_weight = source_weights.select(
        F.sum("chars"), F.sum("weight")
    ).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = target_weight * (scale * (total_chars or 0)) / greatest(chars, lit(1))
    return source_weights.select(
        "source", "chars", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents by source and return the copies in a global random order.

    Each document's copy count is Poisson distributed, with its source's rate as the mean. Null is treated as a
    separate source, and sources without a rate are dropped. Every row is sampled independently, including duplicates.

    Args:
        rates: One ``rate`` per ``source``, such as the output of :func:`compute_source_rates`.

    Returns:
        One row per copy, with all input columns plus the source's ``rate``, ``copy_id`` (unique among the copies of
        an input row) and ``shuffle_key`` (the global sort key).
    """
    rates = rates.select(
        _source_key(col("source")).alias("source_key"), col("rate").cast("double")
    )
    rates = rates.filter("rate > 0")
    keyed_docs = stash_columns(
        docs,
        source_key=_source_key(col("source")),
        draw=xxhash64(lit(seed), "doc_id", "text"),
    )
    with_rates = join_lookup(
        salt_duplicate_keys(keyed_docs, "draw"), rates, on="source_key", by=["draw"]
    )
    with_rates = with_rates.withColumn("parts", ceil(col("rate") / _MEAN_PER_PART))
    parts = with_rates.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    if not rates.filter(col("rate") > _MEAN_PER_PART).isEmpty():
        parts = parts.repartition("draw", "part")

    uniform = shiftrightunsigned(xxhash64("draw", "part"), 11) / float(1 << 53)
    with_counts = parts.select(
        "*", evaluate_once(copies=poisson_quantile(uniform, col("rate") / col("parts")))
    )
    copies = with_counts.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    copy_id = col("copy") * col("parts") + col("part")
    mixed_docs = restore_columns(
        copies,
        docs,
        rate=col("rate"),
        copy_id=copy_id,
        shuffle_key=xxhash64(copy_id, "draw"),
    )
    return mixed_docs.orderBy("shuffle_key")
