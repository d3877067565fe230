"""Join large time-series tables with lookups that may be small but grow with the data.

A lookup is broadcast only after its size has been measured. Larger lookups fall back to an equivalent shuffle join.
A Bloom filter on the lookup keys then removes rows that cannot match before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from heatledger.operators.sieve import BloomFilter
from heatledger.sources.workspace import measure_bytes, total_bytes, write_and_measure

# A hot key is spread over this many tasks, and AQE may split each of them further.
_SALT_BUCKETS = 32

_TARGETS_PER_CHUNK = 64

# A hash table cannot spill, so cap the lookup bytes per task.
_HASHED_BYTES_PER_TASK = 32 * 2**20


def fits_broadcast(lookup: DataFrame, known_bytes: int | None = None) -> bool:
    """Whether a lookup's values, uncompressed, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        threshold >= 0
        and (measure_bytes(lookup) if known_bytes is None else known_bytes) <= threshold
    )


def shuffle_strategy(lookup: DataFrame, size_bytes: int) -> str:
    """Choose a shuffle join hint by lookup size. A hash join avoids sorting, and thus spilling, the larger side."""
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash"
        if size_bytes <= num_partitions * _HASHED_BYTES_PER_TASK
        else "merge"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a shuffle join that spreads each join key over salt buckets by hashing the ``by`` columns.

    Spark's built-in skew handling does not cover a lookup that was aggregated on the join key, or a key that
    only becomes skewed in the join output.
    """
    salted = df.withColumn("lane", pmod(xxhash64(*by), lit(_SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "lane", expr(f"explode(sequence(0L, {_SALT_BUCKETS - 1}L))")
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "lane"], how).drop("lane")


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key, using a broadcast join for a small lookup and a salted join otherwise."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    return salted_join(df, lookup, [on], by, how)


def prefilter_by_points(
    df: DataFrame, points: DataFrame, id_col: str = "point_id"
) -> DataFrame:
    """Keep rows whose ``point_id`` is in ``points[id_col]`` without shuffling them. False positives may remain."""
    ids = points.select(col(id_col).alias("point_id"))
    size_bytes = measure_bytes(points)
    if fits_broadcast(points, size_bytes):
        return df.join(broadcast(ids), "point_id", "left_semi")
    return BloomFilter(ids, size_bytes // (8 * len(points.columns))).candidates(df)


def join_points(df: DataFrame, points: DataFrame, how: str = "inner") -> DataFrame:
    """Join time-series rows with a lookup on ``point_id`` without sending a hot key to a single task."""
    return join_lookup(df, points, on="point_id", by=["date_value"], how=how)


def filter_by_points(
    df: DataFrame, points: DataFrame, id_col: str = "point_id"
) -> DataFrame:
    """Keep time-series rows whose ``point_id`` is in ``points[id_col]``, with no false positives."""
    ids = points.select(col(id_col).alias("point_id"))
    if fits_broadcast(points):
        return df.join(broadcast(ids), "point_id", "left_semi")
    return join_points(df, ids.distinct(), "left_semi")


def fan_out(
    df: DataFrame,
    targets: DataFrame,
    source_col: str = "source_point_id",
    target_col: str = "point_id",
) -> DataFrame:
    """Replicate time-series rows to every target of their source, also matching on date if ``targets`` has one.

    Spark sizes tasks by their input and cannot anticipate the row explosion from a source with many targets.
    Targets are therefore grouped into chunks of bounded size and exploded only after repartitioning by
    source, date and chunk. ``targets`` is read several times.
    """
    on = [name for name in (source_col, "date_value") if name in targets.columns]
    target_list = collect_list(
        struct(*(name for name in targets.columns if name not in on))
    ).alias("targets")

    def shuffle_join(
        left: DataFrame, lookup: DataFrame, by: str, how: str
    ) -> DataFrame:
        return (
            left.join(lookup.hint("merge"), on, how)
            if by in on
            else salted_join(left, lookup, on, [by], how)
        )

    if fits_broadcast(targets):
        rank = row_number().over(Window.partitionBy(*on).orderBy(target_col))
        chunks = (
            targets.withColumn("bundle", ceil(rank / _TARGETS_PER_CHUNK))
            .groupBy(*on, "bundle")
            .agg(target_list)
        )
        joined = df.join(broadcast(chunks), on)
    else:
        chunk_counts = targets.groupBy(*on).agg(
            ceil(count("*") / _TARGETS_PER_CHUNK).alias("bundles")
        )
        with_counts = shuffle_join(
            targets, chunk_counts.filter("bundles > 1"), target_col, "left"
        )
        chunks = with_counts.groupBy(
            *on, pmod(xxhash64(target_col), "bundles").alias("bundle")
        ).agg(target_list)
        joined = shuffle_join(df, chunks, "date_value", "inner")
    repartitioned = joined.repartition(source_col, "date_value", "bundle")
    return repartitioned.select(*df.columns, inline("targets"))


@dataclass(frozen=True)
class KeySet:
    """A set of keys used to filter a large table.

    Attributes:
        keys: Key columns, named after the columns they match. Duplicates are allowed.
        size: Size of ``keys`` in bytes.
        months: Space-separated ISO start dates of the months in ``keys``, if it has a ``date_value`` column.
    """

    keys: DataFrame
    size: int
    months: str = ""

    @staticmethod
    def extent(keys: DataFrame) -> dict[str, Column]:
        """Return the aggregate expressions for ``size`` and, if the keys include a date, ``months``."""
        months = expr(
            "array_join(cast(sort_array(collect_set(trunc(date_value, 'month'))) AS array<string>), ' ')"
        )
        return {"size": total_bytes(keys)} | (
            {"months": months} if "date_value" in keys.columns else {}
        )

    @classmethod
    def measure(cls, keys: DataFrame) -> KeySet:
        return cls(keys, *keys.select(*cls.extent(keys).values()).first())

    @classmethod
    def write(cls, keys: DataFrame, path: str) -> KeySet:
        """Like :meth:`measure`, but materialize keys that are expensive to compute in a new directory."""
        materialized, stats = write_and_measure(keys, path, **cls.extent(keys))
        return cls(materialized, **stats)

    @property
    def few(self) -> bool:
        """Whether the keys are small enough to broadcast."""
        return fits_broadcast(self.keys, self.size)

    @property
    def sieve(self) -> BloomFilter:
        return BloomFilter(self.keys, self.size // (8 * len(self.keys.columns)))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key, pruning partitions if the table is partitioned by month."""
        return self.confirm(self.candidates(df))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Apply the shuffle-free prefilter of :meth:`keep`. False-positive keys may remain, with all their rows."""
        if months := [f"DATE '{month}'" for month in self.months.split()]:
            month_filter = f"month IN ({', '.join(months)})"
            date_filter = f"date_value BETWEEN {months[0]} AND last_day({months[-1]})"
            df = df.filter(
                month_filter if ("month", "date") in df.dtypes else date_filter
            )
        if self.few:
            return self._join(df, "left_semi")
        return self.sieve.candidates(df) if self._dated else df

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Remove false positives from the output of :meth:`candidates`, which may have been aggregated since."""
        return candidates if self.few else self._join(candidates, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match any key."""
        if self.few or not self._dated:
            return self._join(df, "left_anti")
        candidates, unmatched = self.sieve.split(df)
        return self._join(candidates, "left_anti").unionByName(unmatched)

    @property
    def _dated(self) -> bool:
        """Whether the keys include a date. Such keys match little of a long history, so a Bloom filter pays off."""
        return "date_value" in self.keys.columns

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = broadcast(self.keys) if self.few else self.keys.hint("merge")
        return df.join(keys, self.keys.columns, how)
