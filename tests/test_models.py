from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from heatledger.functions.degrees import cooling_degrees, heating_degrees
from heatledger.models import baselines, climate, forecast
from heatledger.models.robust import huber_fit
from heatledger.queries import energy, weather
from heatledger.queries.sql import sql_for
from tests.compare import assert_same_rows, run_sql
from tests.rows import day, collect_tuples


def building_days(spark, buildings):
    """Build a daily energy DataFrame from one (temperatures, energy function) pair per building."""
    rows = [
        (building_id, float(t), float(energy_fn(t)))
        for building_id, (temps, energy_fn) in enumerate(buildings)
        for t in temps
    ]
    daily_df = spark.createDataFrame(
        rows, "building_id bigint, mean_temp double, energy double"
    )
    return daily_df.withColumns(
        {
            "hdd": heating_degrees(col("mean_temp")),
            "cdd": cooling_degrees(col("mean_temp")),
        }
    )


def huber_loss(residuals, threshold):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= threshold,
        abs_residuals**2 / 2,
        threshold * (abs_residuals - threshold / 2),
    ).sum()


def minimize_huber_loss(design, target, threshold):
    """Return the minimum Huber loss using accelerated gradient descent (slow, but independent of the library's solver)."""
    basis = np.linalg.qr(design)[0]
    weights = lookahead = basis.T @ target
    for step in range(3000):
        next_weights = lookahead + basis.T @ np.clip(
            target - basis @ lookahead, -threshold, threshold
        )
        weights, lookahead = next_weights, next_weights + step / (step + 3) * (
            next_weights - weights
        )
    return huber_loss(target - basis @ weights, threshold)


def test_baseline_fit_handles_exact_constant_and_underdetermined_inputs(spark):
    daily_df = building_days(
        spark,
        [
            (
                range(20, 100),
                lambda t: 1e6 + 3000 * max(65 - t, 0) + 50 * max(t - 65, 0),
            ),
            ([*range(5, 65), *[70] * 9], lambda t: 10 + 2 * max(65 - t, 0)),
            (range(20, 100), lambda t: 0.1),
            (range(20, 79), lambda t: t),
            ([40.1] * 80, lambda t: t),
            ([40.1, 90.3] * 40, lambda t: t),
        ],
    )
    assert collect_tuples(baselines.fit(daily_df).drop("days")) == [
        pytest.approx((0, 1e6, 3000, 50, 0, 1), abs=1e-7),
        pytest.approx((1, 10, 2, 0, 0, 1), abs=1e-7),
        pytest.approx((2, 0.1, 0, 0, 0, None), abs=1e-7),
    ]


def test_balance_points_are_recovered_and_ties_resolve_to_lowest(spark):
    daily_df = building_days(
        spark,
        [
            (
                np.arange(20.3, 100),
                lambda t: 100 + 3 * max(57 - t, 0) + 5 * max(t - 72, 0),
            ),
            (np.arange(-30.3, 45), lambda t: 200 - 2 * t),
        ],
    )
    assert collect_tuples(baselines.fit_balance_points(daily_df)) == [
        pytest.approx((0, 57, 72, 100, 3, 5, 0), abs=1e-7),
        pytest.approx((1, 50, 60, 100, 2, 0, 0), abs=1e-7),
    ]


def test_ols_fit_matches_numpy_and_robust_fit_minimizes_huber_loss(spark, folder):
    daily_pdf = run_sql(
        folder,
        f"FROM ({sql_for('building_energy_days')}) WHERE year(date_value) = 2023",
    ).to_pandas()
    ols_fits = {
        row.building_id: row
        for row in energy.energy_degree_day_fit(spark, folder).collect()
    }
    robust_fits = energy.robust_energy_fit(spark, folder).collect()
    assert ols_fits and sorted(row.building_id for row in robust_fits) == sorted(
        ols_fits
    )

    for row in robust_fits:
        building_pdf = daily_pdf[daily_pdf.building_id == row.building_id]
        design = np.column_stack(
            [np.ones(len(building_pdf)), building_pdf.hdd, building_pdf.cdd]
        )
        target = building_pdf.energy.to_numpy()
        feature_mask = (design > 0.001).sum(axis=0) >= 10
        ols_coefs = np.array(
            [ols_fits[row.building_id][name] for name in baselines.COEFFICIENTS]
        )
        robust_coefs = np.array([row[name] for name in baselines.COEFFICIENTS])
        assert ols_coefs[feature_mask] == pytest.approx(
            np.linalg.lstsq(design[:, feature_mask], target)[0], abs=1e-6
        )
        assert not robust_coefs[~feature_mask].any()
        assert (row.days, row.threshold) == pytest.approx(
            (len(building_pdf), 0.05 * np.abs(target).mean())
        )
        assert row.loss == pytest.approx(
            huber_loss(target - design @ robust_coefs, row.threshold),
            rel=1e-12,
            abs=1e-9,
        )
        assert (
            row.loss
            <= minimize_huber_loss(design[:, feature_mask], target, row.threshold)
            * (1 + 1e-5)
            + 1e-7
        )


def test_huber_fit_is_robust_to_outliers():
    hdd = np.arange(100.0)
    energy_use = np.where(hdd % 10 == 9, 1e6, 50 + 2 * hdd)
    coefficients, _ = huber_fit(
        np.column_stack([np.ones(100), hdd, np.zeros(100)]), energy_use, threshold=1.0
    )
    assert coefficients == pytest.approx([50, 2, 0], abs=0.2)


def test_hourly_load_model_beats_mean_baseline_on_held_out_hours(spark, folder):
    result = energy.hourly_load_model(spark, folder).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_energy"),
        run_sql(folder, sql_for("held_out_hours")),
    )
    actual, baseline, predicted = (column.to_numpy() for column in result.columns[-3:])
    assert np.abs(predicted - actual).mean() <= 0.5 * np.abs(baseline - actual).mean()


def test_forecast_beats_persistence_on_held_out_days_and_is_deterministic(
    spark, sample_dir
):
    result, rerun = (
        weather.next_day_temperature_forecast(spark, sample_dir).toArrow()
        for _ in range(2)
    )
    assert_same_rows(
        result.drop_columns("predicted_temp"),
        run_sql(sample_dir, sql_for("held_out_days")),
    )
    assert_same_rows(result, rerun)
    actual, previous, predicted = (column.to_numpy() for column in result.columns[-3:])
    assert np.linalg.norm(predicted - actual) < 0.97 * np.linalg.norm(previous - actual)


def test_forecast_features_have_no_target_leakage(spark):
    def compute_features(last_temp):
        temps = {day(-40): 10.0, day(-3): 50.0, day(-1): 54.0, day(0): last_temp}
        rows = [
            (1, date_value, f"0{hour}:00:00", temp)
            for date_value, temp in temps.items()
            for hour in range(4)
        ]
        features_df = forecast.forecast_days(
            spark.createDataFrame(
                rows, ["point_id", "date_value", "time_value", "temp"]
            )
        )
        return collect_tuples(
            features_df, "date_value", "previous_temp", *forecast.FEATURES
        )

    assert (
        compute_features(0.0)
        == compute_features(99.0)
        == [(day(0), 54.0, 0.0, -2.0, -2.0)]
    )


def assert_clusters_converged(profiles, labels, distances):
    """Assert that clusters are numbered in order of appearance and each profile is assigned to its nearest centroid."""
    num_clusters = min(6, len(np.unique(profiles, axis=0)))
    assert list(dict.fromkeys(labels)) == list(range(1, num_clusters + 1))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(1, num_clusters + 1)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(profiles)), labels - 1], abs=1e-6
    )
    assert (distances <= distance_matrix.min(axis=1) + 0.001).all()


def test_climate_clusters_converge(spark, folder):
    daily_pdf = run_sql(
        folder, f"SELECT *, month(date_value) AS month FROM ({sql_for('station_days')})"
    ).to_pandas()
    daily_pdf = daily_pdf[
        daily_pdf.date_value.between(date(2023, 1, 1), date(2023, 12, 31))
    ]
    profiles_pdf = (
        daily_pdf.pivot_table("mean_temp", "station_id", "month").dropna().round(9)
    )
    clusters_pdf = (
        weather.climate_clusters(spark, folder).toPandas().sort_values("station_id")
    )
    assert list(clusters_pdf.station_id) == list(profiles_pdf.index)
    assert clusters_pdf.annual_mean.to_numpy() == pytest.approx(
        profiles_pdf.mean(axis=1).to_numpy()
    )
    assert_clusters_converged(
        profiles_pdf.to_numpy(),
        clusters_pdf.cluster.to_numpy(),
        clusters_pdf.distance.to_numpy(),
    )


def test_profiles_with_equal_annual_means_leave_no_empty_clusters(spark):
    profiles = np.array(
        [
            [50.0 + amplitude, 50.0 - amplitude] * 6
            for amplitude in [0] * 20 + [1, 2, 3, 10, 11, 30, -30]
        ]
    )
    rows = [
        (station_id, 50.0, *profile)
        for station_id, profile in enumerate(profiles.tolist())
    ]
    stations_df = spark.createDataFrame(
        rows, ["station_id", "annual_mean", *climate.MONTHS]
    ).cache()
    clusters_pdf = (
        climate.cluster_profiles(stations_df).toPandas().sort_values("station_id")
    )
    assert_clusters_converged(
        profiles, clusters_pdf.cluster.to_numpy(), clusters_pdf.distance.to_numpy()
    )


def test_fits_raise_on_non_convergence(spark):
    design = np.column_stack([np.ones(50), np.arange(50.0)])
    target = np.arange(50.0) ** 2
    with pytest.raises(ArithmeticError, match="2 steps"):
        huber_fit(design, target, threshold=1.0, max_steps=2)

    # Initialization clusters 9.9 with 0, and the first iteration reassigns it to the cluster containing 10.1.
    mean_temp = lit([0.0, 9.9, 10.1, 25.0, 35.0, 45.0, 60.0])[col("station_id")]
    stations_df = (
        spark.range(7)
        .toDF("station_id")
        .withColumns(dict.fromkeys((*climate.MONTHS, "annual_mean"), mean_temp))
    )
    with pytest.raises(ArithmeticError, match="1 steps"):
        climate.cluster_profiles(stations_df, max_steps=1)
