"""Backfill a streaming job's tables by replaying historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.clock import to_seconds
from heatledger.schemas import Table
from heatledger.sources.files import HadoopFileSystem
from heatledger.sources.landing import read_landing_stream
from heatledger.sources.store import Store
from heatledger.sources.workspace import new_folder

StreamJob = Callable[[Store, DataFrame], StreamingQuery]


def replay(
    store: Store, job: StreamJob, table: Table, arrival_col: str, num_batches: int = 3
) -> Store:
    """Replay a table, unmodified, through a job that has not run before and return the updated store.

    Rows are split into batches covering equal time ranges of ``arrival_col``. The job stops after each
    batch and resumes from its checkpoint for the next, as it would when run on a schedule.
    """
    spark, df = store.spark, store.read(table)
    arrival_seconds = to_seconds(col(arrival_col))
    min_arrival, max_arrival = df.select(
        F.min(arrival_seconds), F.max(arrival_seconds)
    ).first()
    if min_arrival is None:
        return store

    replay_dir = new_folder(spark, "replay")
    batch_col = floor(
        (arrival_seconds - min_arrival) * num_batches / (max_arrival - min_arrival + 1)
    )
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        f"{replay_dir}/waiting"
    )
    fs = HadoopFileSystem(spark, replay_dir)
    fs.make_folder("landed")
    for batch_index in range(num_batches):
        if fs.exists(f"waiting/delivery={batch_index}"):
            fs.move(f"waiting/delivery={batch_index}", f"landed/{batch_index}")
            job(
                store, read_landing_stream(spark, f"{replay_dir}/landed", table)
            ).awaitTermination()
    return store.reopen()
