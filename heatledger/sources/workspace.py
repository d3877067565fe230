"""Helpers for materializing intermediate results so that jobs survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from heatledger.settings import MissingSettingError
from heatledger.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_PROPERTY = "heatledger.scratch"
_written_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise MissingSettingError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _scratch_folder()


@cache
def _scratch_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="heatledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent = (
        spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
        or f"{shared_folder(spark)}/heatledger"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Write intermediate results within this context to a scratch directory that is deleted on exit.

    The path is set as a Spark local property, which propagates to :func:`run_concurrently` steps but not to
    other threads.
    """
    sc = spark.sparkContext
    previous_path = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with HadoopFileSystem(spark, shared_folder(spark)).trial_folder(
        "heatledger"
    ) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_path)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_measure(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`write_and_read`, but also compute named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return write_and_read(observed_df, path), observation.get


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates the uncompressed size of ``rows``.

    Counts eight bytes per value, plus the length of string, binary and nested values.
    """
    size_exprs = [str(8 * len(rows.columns))]
    for name, dtype in rows.dtypes:
        quoted_name = f"`{name.replace('`', '``')}`"
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string({quoted_name})), 0L)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0L)")


def measure_bytes(rows: DataFrame) -> int:
    """Return :func:`total_bytes` for ``rows``. Triggers a job unless they come from :func:`materialize_lookup`."""
    return (
        _written_bytes[rows]
        if rows in _written_bytes
        else rows.select(total_bytes(rows)).first()[0]
    )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory, truncating their lineage."""
    return write_and_read(rows, new_folder(rows.sparkSession, prefix))


def materialize_lookup(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but also record the size so that joins can decide whether to broadcast."""
    stored_df, metrics = write_and_measure(
        rows, new_folder(rows.sparkSession, prefix), size=total_bytes(rows)
    )
    _written_bytes[stored_df] = metrics["size"]
    return stored_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist them on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. This also affects its other threads."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, since small sequential writes would underutilize the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
