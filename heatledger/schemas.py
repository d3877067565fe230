"""Schemas and keys for the input tables and the tables maintained by jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        name: The table name in a directory or store.
        schema: The columns as a flat DDL string.
        key: The primary key columns.
        unit: The key columns that define the groups of rows an upsert rewrites; defaults to the full key.
        measure: The column whose previous value an upsert reports as ``old_value``.
        provenance: DDL for additional row-level lineage columns, which exist only in a store.
        raw_text: The column that holds the original, unparsed text of ``measure``.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    unit: tuple[str, ...] = ()
    measure: str | None = None
    provenance: str | None = None
    raw_text: str | None = None

    def __post_init__(self) -> None:
        if not self.unit:
            object.__setattr__(self, "unit", self.key)

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, {self.provenance}" if self.provenance else self.schema

    @property
    def stored_types(self) -> dict[str, str]:
        return dict(field.split() for field in self.stored_schema.split(","))

    @property
    def unit_schema(self) -> str:
        return ", ".join(f"{name} {self.types[name]}" for name in self.unit)


POINT_DAY = ("point_id", "date_value")
SERIES_DAY = ("site_id", "point_id", "date_value")
READING_KEY = (*SERIES_DAY, "time_value")

# READING_KEY reordered for joins and windows. Spark sorts fastest with a high-cardinality leading column.
READING_ORDER = ("point_id", "date_value", "time_value", "site_id")

# Provenance columns record which job last wrote a reading, when, and from which update, response or source point.
READINGS = Table(
    "trend_readings",
    "site_id bigint, point_id bigint, date_value date, time_value string, rd_value string, "
    "numeric_value double",
    key=READING_ORDER,
    unit=SERIES_DAY,
    measure="numeric_value",
    provenance="written_by string, written_at timestamp_ntz, origin_id bigint",
    raw_text="rd_value",
)
UPDATES = Table(
    "trend_updates",
    f"update_id bigint, received_at timestamp_ntz, {READINGS.schema}",
    key=("update_id",),
)
RESPONSES = Table(
    "weather_responses",
    "response_id bigint, station_id bigint, request_date date, fetched_at timestamp_ntz, status int, "
    "body string",
    key=("response_id",),
)
NEXT_NIGHT_RESPONSES = Table(
    "next_night_responses", RESPONSES.schema, key=RESPONSES.key
)
RANGE_RESPONSES = Table(
    "range_responses",
    "response_id bigint, station_id bigint, first_date date, last_date date, fetched_at timestamp_ntz, "
    "status int, body string",
    key=("response_id",),
)
STATIONS = Table(
    "weather_stations",
    "station_id bigint, latitude double, longitude double, link string, point_id bigint, enabled int, "
    "last_run timestamp_ntz",
    key=("station_id",),
)
POINTS = Table(
    "points",
    "point_id bigint, site_id bigint, point_name string, point_class int, building_id bigint, "
    "point_type int, hidden int",
    key=("point_id",),
)
MARKERS = Table(
    "point_daily",
    "point_id bigint, date_value date, new_records bigint",
    key=POINT_DAY,
    measure="new_records",
)
METADATA = Table(
    "point_metadata", "point_id bigint, metadata_code int, metadata_value string"
)
DEGREE_DAY_POINTS = Table("degree_day_points", "point_id bigint, station_id bigint")
ALIASES = Table("station_aliases", "building_id bigint, station_id bigint")
BUILDINGS = Table(
    "buildings",
    "building_id bigint, building_name string, site_id bigint",
    key=("building_id",),
)
CALENDAR = Table("dim_date", "date_value date", key=("date_value",))

TREND_STORE_TABLES = (
    READINGS,
    STATIONS,
    POINTS,
    MARKERS,
    METADATA,
    DEGREE_DAY_POINTS,
    ALIASES,
    BUILDINGS,
    CALENDAR,
)
INPUT_TABLES = (
    *TREND_STORE_TABLES,
    UPDATES,
    RESPONSES,
    NEXT_NIGHT_RESPONSES,
    RANGE_RESPONSES,
)

DEFERRED_DAYS = Table(
    "deferred_days",
    "run_at timestamp_ntz, station_id bigint, request_date date",
    key=("run_at", "station_id", "request_date"),
)
CALL_LOG = Table(
    "call_log",
    "run_at timestamp_ntz, station_id bigint, request_date date, response_id bigint, status int, "
    "outcome string",
    key=("run_at", "station_id", "request_date"),
)
RESPONSE_QUARANTINE = Table(
    "response_quarantine",
    "response_id bigint, position int, element string, station_id bigint, request_date date, "
    "reason string",
    key=("response_id", "position", "element"),
    unit=("response_id", "station_id", "request_date"),
)
RANGE_QUARANTINE = Table(
    "range_quarantine",
    "response_id bigint, day int, position int, element string, station_id bigint, reason string",
    key=("response_id", "day", "position", "element"),
    unit=("response_id",),
)
UPDATE_QUARANTINE = Table(
    "update_quarantine", f"{UPDATES.schema}, reason string", key=("update_id",)
)
DEGREE_DAY_HISTORY = Table(
    "degree_day_history",
    "point_id bigint, date_value date, readings bigint, mean_temp double, base double, degree_days double",
    key=POINT_DAY,
)
REPLAY_LOG = Table(
    "replay_log",
    "point_id bigint, date_value date, time_value string, change string, old_value double, "
    "new_value double, response_id bigint",
)
RESPONSE_READINGS = Table(
    "response_readings",
    "response_id bigint, station_id bigint, request_date date, element string, date_value date, "
    "time_value string, value double",
    key=("response_id", "element", "date_value", "time_value"),
)
LOADED_RESPONSES = Table(
    "loaded_responses",
    "response_id bigint, station_id bigint, request_date date",
    key=("response_id",),
)
STATION_READINGS = Table(
    "station_readings",
    "station_id bigint, element string, date_value date, time_value string, value double, response_id bigint",
    key=("station_id", "element", "date_value", "time_value"),
    unit=("station_id", "date_value"),
)
CALL_HEALTH = Table(
    "call_health",
    "window_start timestamp_ntz, calls bigint, failures bigint, throttled bigint, failure_share double",
    key=("window_start",),
)
ALIAS_READINGS = Table(
    "alias_readings",
    "site_id bigint, point_id bigint, date_value date, time_value string, numeric_value double, "
    "source_point_id bigint, update_id bigint",
    key=READING_ORDER,
    unit=SERIES_DAY,
)
CURRENT_CONDITIONS = Table(
    "current_conditions",
    "site_id bigint, point_id bigint, local_time timestamp_ntz, numeric_value double, update_id bigint, "
    "received_at timestamp_ntz",
    key=("site_id", "point_id"),
)
SESSIONS = Table(
    "reporting_sessions",
    "point_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, updates bigint, silent_seconds bigint",
    key=("point_id", "started_at"),
)

# Tables that gain a directory with every nightly run or batch, and so benefit from periodic compaction.
GROWING_TABLES = (
    READINGS,
    POINTS,
    MARKERS,
    CALL_LOG,
    DEFERRED_DAYS,
    RESPONSE_QUARANTINE,
    RANGE_QUARANTINE,
    UPDATE_QUARANTINE,
    DEGREE_DAY_HISTORY,
    REPLAY_LOG,
    RESPONSE_READINGS,
    LOADED_RESPONSES,
    STATION_READINGS,
    CALL_HEALTH,
    ALIAS_READINGS,
    CURRENT_CONDITIONS,
    SESSIONS,
)
