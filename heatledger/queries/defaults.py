"""Default settings and shared helpers for the queries."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from heatledger.plans.nightly import IncompleteRunError
from heatledger.schemas import Table
from heatledger.settings import RunSettings
from heatledger.sources.store import Store
from heatledger.sources.workspace import new_folder

log = logging.getLogger(__name__)

RUN = RunSettings(as_of=datetime(2024, 4, 15))

# Calls per run in a request plan when the settings have no call quota.
PLANNED_CALLS_PER_RUN = 1000

# Placeholder: jobs require an access key, but an archive used in place of the service ignores it.
ARCHIVE_KEY = "unused-by-the-archive"

# Models are trained on this year and scored on later data. Hourly load models use a later training cutoff.
TRAINING_YEAR = 2023
LOAD_TRAINING_ENDS = date(2024, 4, 1)


def in_year(year: int) -> Column:
    """Check whether ``date_value`` is in ``year``, using a date range to allow predicate pushdown."""
    return col("date_value").between(date(year, 1, 1), date(year, 12, 31))


def after_year(year: int) -> Column:
    """Check whether ``date_value`` is after the end of ``year``."""
    return col("date_value") > date(year, 12, 31)


@contextmanager
def log_collection_errors() -> Iterator[None]:
    """Log failed and deferred calls instead of raising, so the query still returns its rows."""
    try:
        yield
    except IncompleteRunError as error:
        log.warning("%s", error)


def new_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in the shared directory, seeded with the given input tables."""
    store = Store.over(spark, new_folder(spark, "store"), data_dir, tables)
    store.require(*tables)
    return store
