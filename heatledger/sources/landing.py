"""Landing directories that stage response and update files for ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heatledger.schemas import RESPONSES, Table
from heatledger.settings import require

_OPTIONS = {
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    },
    "parquet": {},
}
LANDING_FORMATS = tuple(_OPTIONS)


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to a landing directory as JSON Lines, partitioned by fetch date."""
    (
        responses.select(
            *RESPONSES.columns, col("fetched_at").cast("date").alias("fetched_date")
        )
        .write.mode("append")
        .option("timestampNTZFormat", _OPTIONS["json"]["timestampNTZFormat"])
        .partitionBy("fetched_date")
        .json(landing_dir)
    )


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing directory recursively as a file stream with the table's declared schema."""
    require(landing_folder=landing_dir)
    reader = (
        spark.readStream.format(file_format)
        .schema(table.schema)
        .options(**_OPTIONS[file_format])
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.option("recursiveFileLookup", True).load(landing_dir)
