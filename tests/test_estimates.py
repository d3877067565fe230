"""Tests comparing approximate queries with exact results."""

import numpy as np
import pytest

from heatledger.analytics.temperatures import DESIGN_QUANTILES
from heatledger.queries.sql import sql_for
from heatledger.queries.weather import design_temperatures_approx
from tests.compare import run_sql


def test_approx_design_temperatures_are_within_rank_error_bound(spark, folder):
    temps_by_station = (
        run_sql(folder, sql_for("station_temperatures"))
        .to_pandas()
        .groupby("station_id")
        .temp
    )
    estimates = design_temperatures_approx(spark, folder).collect()
    assert sorted(row.station_id for row in estimates) == sorted(
        temps_by_station.groups
    )
    for row in estimates:
        sorted_temps = np.sort(temps_by_station.get_group(row.station_id))
        assert row.readings == len(sorted_temps)
        for name, quantile in DESIGN_QUANTILES.items():
            ranks = np.flatnonzero(sorted_temps == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_temps)).min()
                <= 0.001 * len(sorted_temps) + 1
            )
