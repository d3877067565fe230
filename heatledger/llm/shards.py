"""Process documents in size-bounded shards and shuffle per-word records between shards as arrays.

A corpus has one fingerprint per word. Storing each as a Spark row would take several times the size of the text, so
a task emits one row per destination, a *pack*, whose array columns hold all its records for that destination.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from heatledger.llm.arrays import run_start_mask
from heatledger.llm.rows import salt_duplicate_keys

SHARD_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 64
_SHARDS_PER_BUCKET = 2


@dataclass(frozen=True)
class Shards:
    """Documents hash-partitioned so that duplicate texts, duplicate rows and large sources do not cause skew.

    A shard has the same rows in the same order on every read, including task retries, so word positions stay valid
    across passes. All passes of a query share a single shuffle of the texts.

    Attributes:
        docs: A DataFrame with the columns ``shard``, ``doc_id`` and ``text``.
        count: The number of shards, which grows with the corpus.
    """

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
        docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        row_count, text_bytes = docs.select(
            F.count("*"), F.sum(octet_length("text"))
        ).first()
        min_shards = math.ceil(
            (row_count * _ROW_OVERHEAD_BYTES + (text_bytes or 0)) / shard_bytes
        )
        shard_count = max(min_shards, docs.sparkSession.sparkContext.defaultParallelism)
        salted = salt_duplicate_keys(
            docs.withColumn("shard", xxhash64("doc_id", "text")), "shard"
        )
        return cls(
            salted.withColumn("shard", pmod("shard", lit(shard_count)).cast("int")),
            shard_count,
        )

    @property
    def buckets(self) -> int:
        """The number of fingerprint buckets needed to keep each one no larger than a few shards."""
        return math.ceil(self.count / _SHARDS_PER_BUCKET)

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(shard, docs)`` for every shard."""
        return self.docs.groupBy("shard").applyInArrow(
            lambda key, docs: func(key[0].as_py(), _sort_documents(docs)), schema
        )

    def apply_with(
        self,
        rows: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func(shard, docs, rows)`` for every shard, cogrouped with ``rows`` on their ``recipient`` column."""
        cogrouped = self.docs.groupBy("shard").cogroup(rows.groupBy("recipient"))
        return cogrouped.applyInArrow(
            lambda key, docs, group: func(key[0].as_py(), _sort_documents(docs), group),
            schema,
        )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket of each 64-bit hash, based on its upper 32 bits."""
    return ((hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)).astype(
        np.int32
    )


def pack_schema(**field_types: str) -> str:
    """Build the DDL schema for packs whose records have the given fields."""
    return ", ".join(
        [
            "recipient int",
            "sender int",
            *(f"{name} array<{dtype}>" for name, dtype in field_types.items()),
        ]
    )


def pack(sender: int, recipients: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Group records into one row per recipient, with an array column for each field."""
    order = np.argsort(recipients, kind="stable")
    starts = np.flatnonzero(run_start_mask(recipients[order]))
    offsets = np.append(starts, len(order)).astype(np.int32)
    routing = {
        "recipient": recipients[order[starts]],
        "sender": np.full(len(starts), sender, dtype=np.int32),
    }
    return pa.table(
        routing
        | {
            name: pa.ListArray.from_arrays(offsets, field[order])
            for name, field in fields.items()
        }
    )


def unpack(packs: pa.Table, *field_names: str) -> tuple[np.ndarray, ...]:
    """Flatten packs into arrays: the sender of each record, followed by the requested fields."""
    senders = np.repeat(
        packs["sender"].to_numpy(),
        pc.list_value_length(packs[field_names[0]]).to_numpy(),
    )
    return senders, *(pc.list_flatten(packs[name]).to_numpy() for name in field_names)


def apply_per_recipient(
    packs: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group packs by recipient and call ``func(recipient, packs)`` for every group."""
    return packs.groupBy("recipient").applyInArrow(
        lambda key, group: func(key[0].as_py(), group), schema
    )
