"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from heatledger import schemas
from heatledger.schemas import Table
from heatledger.settings import require
from heatledger.sources.files import HadoopFileSystem


def _table_property(table: Table) -> property:
    return property(
        lambda source: source.read_input(table), doc=f"The ``{table.name}`` table."
    )


class TableSource(ABC):
    """Base class for sources of input tables."""

    readings = _table_property(schemas.READINGS)
    updates = _table_property(schemas.UPDATES)
    responses = _table_property(schemas.RESPONSES)
    stations = _table_property(schemas.STATIONS)
    points = _table_property(schemas.POINTS)
    markers = _table_property(schemas.MARKERS)
    metadata = _table_property(schemas.METADATA)
    degree_day_points = _table_property(schemas.DEGREE_DAY_POINTS)
    aliases = _table_property(schemas.ALIASES)
    buildings = _table_property(schemas.BUILDINGS)
    calendar = _table_property(schemas.CALENDAR)

    @abstractmethod
    def read_input(self, table: Table) -> DataFrame:
        """Read a required table with its declared schema."""


class TableFolder(TableSource):
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        require(input_folder=folder)
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)

    def read_input(self, table: Table) -> DataFrame:
        filename = f"{table.name}.parquet"
        if not self._files.exists(filename):
            raise FileNotFoundError(f"{self.folder} has no {filename}")
        return (
            self.spark.read.schema(table.schema)
            .parquet(f"{self.folder}/{filename}")
            .selectExpr(*table.columns)
        )
