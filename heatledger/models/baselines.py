"""Degree-day baselines: ``energy = intercept + heating_slope * hdd + cooling_slope * cdd``.

With two terms, least squares has a closed-form solution based on means, variances and covariances, so any
number of buildings can be fitted with built-in Spark aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    first,
    greatest,
    lit,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from heatledger.functions.clock import month_start
from heatledger.functions.degrees import cooling_degrees, heating_degrees
from heatledger.schemas import Table

BASELINES = Table(
    "energy_baselines",
    "building_id bigint, days bigint, intercept double, heating_slope double, cooling_slope double, "
    "rmse double, r_squared double",
    key=("building_id",),
)
COEFFICIENTS = ("intercept", "heating_slope", "cooling_slope")

# A fit requires MIN_DAYS days. A term is included if it exceeds TERM_FLOOR on at least MIN_TERM_DAYS of them.
MIN_DAYS = 60
TERM_FLOOR = 0.001
MIN_TERM_DAYS = 10

HEATING_BASES = range(50, 71)
COOLING_BASES = range(60, 81)

# Relative tolerances for treating a value as floating-point noise and two errors as equal, respectively.
_EPSILON = 1e-12
_TIE_TOLERANCE = 1e-9


def expected_energy() -> Column:
    """Return the daily energy use predicted by the baseline."""
    return (
        col("intercept")
        + col("heating_slope") * col("hdd")
        + col("cooling_slope") * col("cdd")
    )


def _moments(window: WindowSpec | None = None) -> list[Column]:
    """Return the sufficient statistics for a fit, as aggregate or window expressions."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    moments = {
        "days": apply_window(count("*")),
        "energy_mean": apply_window(avg("energy")),
        "energy_variance": apply_window(var_pop("energy")),
    }
    for term in ("hdd", "cdd"):
        # An excluded term gets zero mean, unit variance and zero covariance, which makes its slope 0.
        is_included = (
            apply_window(count(when(col(term) > TERM_FLOOR, 1))) >= MIN_TERM_DAYS
        )
        moments |= {
            f"{term}_mean": when(is_included, apply_window(avg(term))).otherwise(0.0),
            f"{term}_variance": when(
                is_included, apply_window(var_pop(term))
            ).otherwise(1.0),
            f"{term}_covariance": when(
                is_included, apply_window(covar_pop(term, "energy"))
            ).otherwise(0.0),
        }
    return [moment.alias(name) for name, moment in moments.items()]


def _solve(moments: DataFrame) -> DataFrame:
    """Add the coefficients, dropping fits that have too few days or no unique solution."""
    h_mean, h_variance, h_covariance = (
        col(f"hdd_{name}") for name in ("mean", "variance", "covariance")
    )
    c_mean, c_variance, c_covariance = (
        col(f"cdd_{name}") for name in ("mean", "variance", "covariance")
    )
    # No day needs both heating and cooling, so the product of the two terms is always 0.
    hc_covariance = -h_mean * c_mean
    determinant = h_variance * c_variance - hc_covariance * hc_covariance
    scale = (h_variance + h_mean * h_mean) * (c_variance + c_mean * c_mean)
    intercept = (
        col("energy_mean")
        - col("heating_slope") * h_mean
        - col("cooling_slope") * c_mean
    )
    return (
        moments.filter((col("days") >= MIN_DAYS) & (determinant > _EPSILON * scale))
        .withColumn(
            "heating_slope",
            try_divide(
                h_covariance * c_variance - hc_covariance * c_covariance, determinant
            ),
        )
        .withColumn(
            "cooling_slope",
            try_divide(
                c_covariance * h_variance - hc_covariance * h_covariance, determinant
            ),
        )
        .withColumn("intercept", intercept)
    )


def join_baseline_coefficients(
    daily_df: DataFrame, key_cols: Sequence[str] = ("building_id",)
) -> DataFrame:
    """Add each key's coefficients to its daily rows, dropping keys without a fit. An excluded term has mean 0."""
    return _solve(daily_df.select("*", *_moments(Window.partitionBy(*key_cols))))


def fit(daily_df: DataFrame, key_cols: Sequence[str] = ("building_id",)) -> DataFrame:
    """Fit one baseline per key from at most one row per key and date. ``r_squared`` is null if energy is constant."""
    residual = col("energy") - expected_energy()
    mse = avg(residual * residual)
    variance = first("energy_variance")
    has_variance = sqrt(variance) > _EPSILON * F.abs(first("energy_mean"))
    return (
        join_baseline_coefficients(daily_df, key_cols)
        .groupBy(*key_cols)
        .agg(
            *(first(name).alias(name) for name in ("days", *COEFFICIENTS)),
            sqrt(mse).alias("rmse"),
            when(has_variance, 1 - mse / variance).alias("r_squared"),
        )
    )


def _with_degree_days(
    daily_df: DataFrame, heating_base_col: str, cooling_base_col: str
) -> DataFrame:
    mean_temp = col("mean_temp")
    return daily_df.withColumns(
        {
            "hdd": heating_degrees(mean_temp, col(heating_base_col)),
            "cdd": cooling_degrees(mean_temp, col(cooling_base_col)),
        }
    )


def _select_best_bases(daily_df: DataFrame) -> DataFrame:
    """Grid-search the heating and cooling base temperatures that minimise each building's error.

    A term's moments depend only on its own base, so daily rows are aggregated once per base, not per pair.
    """
    min_base = HEATING_BASES[0]
    max_base = COOLING_BASES[-1]
    exploded = daily_df.withColumn(
        "base", explode(sequence(lit(min_base), lit(max_base)))
    )
    base_moments = (
        _with_degree_days(exploded, "base", "base")
        .groupBy("building_id", "base")
        .agg(*_moments())
    )
    moment_cols = [
        name for name in base_moments.columns if name not in ("building_id", "base")
    ]
    moment_exprs = (
        f"by_base[{'cooling_base' if name.startswith('cdd') else 'heating_base'} - {min_base}].{name} AS {name}"
        for name in moment_cols
    )
    cooling_bases = sequence(
        greatest("heating_base", lit(COOLING_BASES[0])), lit(max_base)
    )
    candidates = (
        base_moments.groupBy("building_id")
        .agg(sort_array(collect_list(struct("base", *moment_cols))).alias("by_base"))
        .withColumn(
            "heating_base", explode(sequence(lit(min_base), lit(HEATING_BASES[-1])))
        )
        .withColumn("cooling_base", explode(cooling_bases))
        .selectExpr("building_id", "heating_base", "cooling_base", *moment_exprs)
    )

    mse = col("mean_square")
    variance = col("energy_variance")
    explained_variance = col("heating_slope") * col("hdd_covariance") + col(
        "cooling_slope"
    ) * col("cdd_covariance")
    min_mse = F.min(mse).over(Window.partitionBy("building_id"))
    return (
        _solve(candidates)
        .select(
            "building_id",
            "heating_base",
            "cooling_base",
            variance,
            (variance - explained_variance).alias("mean_square"),
        )
        .withColumn(
            "ties", mse <= min_mse * (1 + _TIE_TOLERANCE) ** 2 + _EPSILON * variance
        )
        .filter("ties")
        .groupBy("building_id")
        .agg(F.min(struct("heating_base", "cooling_base")).alias("bases"))
        .select("building_id", "bases.*")
    )


def fit_balance_points(daily_df: DataFrame) -> DataFrame:
    """Fit each building's baseline at its best-fitting base temperatures, preferring the lowest bases on ties.

    ``daily_df`` is read twice: to select the bases, and to fit at them with the error computed from daily residuals.
    """
    key_cols = ("building_id", "heating_base", "cooling_base")
    partitioned = daily_df.repartition("building_id")
    degree_days = _with_degree_days(
        partitioned.join(_select_best_bases(partitioned), "building_id"),
        "heating_base",
        "cooling_base",
    )
    return fit(degree_days, key_cols).select(*key_cols, *COEFFICIENTS, "rmse")


def rank_stations(candidate_days: DataFrame) -> DataFrame:
    """Rank each building's candidate stations by R-squared, preferring the assigned station on ties."""
    rank_window = Window.partitionBy("building_id").orderBy(
        F.round("r_squared", 6).desc(), desc("assigned"), "station_id"
    )
    key_cols = ("building_id", "station_id", "assigned")
    fits = fit(candidate_days, key_cols).filter(col("r_squared").isNotNull())
    return fits.select(
        *key_cols, "days", "r_squared", row_number().over(rank_window).alias("fit_rank")
    )


def monthly_savings(daily_df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute monthly and cumulative savings per building: weather-adjusted baseline minus actual energy use."""
    cumulative_window = Window.partitionBy("building_id").orderBy("month")
    return (
        daily_df.join(baselines.select("building_id", *COEFFICIENTS), "building_id")
        .groupBy("building_id", month_start().alias("month"))
        .agg(
            count("*").alias("days"),
            F.sum("energy").alias("actual_energy"),
            F.sum(expected_energy()).alias("expected_energy"),
        )
        .withColumn("savings", col("expected_energy") - col("actual_energy"))
        .withColumn("savings_to_date", F.sum("savings").over(cumulative_window))
    )
