"""Per-test overrides of the Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import SparkSession

# Force large-table query plans on small tables by disabling automatic broadcast joins and partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Broadcast joins stay enabled, but every key set exceeds the threshold.
LARGE_BATCH_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "8"}


def _shuffle_files(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@contextmanager
def assert_max_shuffle_bytes(spark: SparkSession, limit: int) -> Iterator[None]:
    """Run a block with ``LARGE_BATCH_SETTINGS`` and fail if the shuffle files it leaves exceed ``limit`` bytes."""
    existing_files = _shuffle_files(spark)
    with override_settings(spark, LARGE_BATCH_SETTINGS):
        yield
    shuffle_bytes = sum(
        size
        for path, size in _shuffle_files(spark).items()
        if path not in existing_files
    )
    assert shuffle_bytes <= limit, f"{shuffle_bytes} bytes were shuffled"


@contextmanager
def override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
