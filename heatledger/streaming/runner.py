"""Run streaming queries with exactly one store commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatledger.sources.store import ConcurrentCommitError, Store
from heatledger.sources.workspace import scratch

BatchHandler = Callable[[Store, DataFrame], object]

# Late rows are never dropped, so state is never evicted and must be kept off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_COMMIT_ATTEMPTS = 5


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state store settings not already set on the session. A query copies them on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def commit_batch(
    store: Store, job_name: str, batch_id: int, batch: DataFrame, handler: BatchHandler
) -> Store:
    """Apply ``handler`` to the latest store snapshot and commit, unless the batch is already committed.

    The batch id is committed atomically with the data, so a batch that Spark replays after a crash is a
    no-op. If another job commits first, the batch is retried on the new snapshot. Returns the updated store.
    """
    progress_key = f"stream/{job_name}"
    for attempts_left in reversed(range(_COMMIT_ATTEMPTS)):
        snapshot = store.reopen()
        if batch_id <= snapshot.progress.get(progress_key, -1):
            # Stateful operators save their state only if their output is consumed.
            batch.write.format("noop").mode("append").save()
            return snapshot
        with scratch(store.spark):
            handler(snapshot, batch)
        try:
            snapshot.commit({progress_key: batch_id})
            return snapshot
        except ConcurrentCommitError:
            if not attempts_left:
                raise


def start_job(
    store: Store,
    job_name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming job. Its checkpoint is kept under the store root so the two stay in sync.

    Args:
        every: The trigger interval, such as ``"1 minute"``. If omitted, the query processes all available
            data and then stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Resume from the last known version to avoid listing all earlier commits.
        nonlocal store
        store = commit_batch(store, job_name, batch_id, batch, handler)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _state_store_settings(stream_df.sparkSession):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/_streams/{job_name}")
            .trigger(**trigger)
            .start()
        )
