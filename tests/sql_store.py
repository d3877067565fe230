"""A DuckDB-backed trend store that applies each job's SQL statements in sequence."""

from __future__ import annotations

import pyarrow as pa

from heatledger import RunSettings
from heatledger.queries.sql import sql_for
from heatledger.schemas import INPUT_TABLES
from tests.compare import connect_duckdb
from tests.rows import RUN

FIRST_NEW_ID = 2**60
_KEY = "site_id, point_id, date_value, time_value"


class SqlStore:
    def __init__(self, folder: str, keep_markers: bool = True) -> None:
        self._connection = connect_duckdb(folder)
        self._keep_markers = keep_markers
        for table in INPUT_TABLES:
            self._connection.execute(
                f"CREATE TEMP TABLE {table.name} AS FROM memory.{table.name}"
            )

    def query(self, statement: str) -> pa.Table:
        return self._connection.sql(statement).to_arrow_table()

    def replace(self, table: str, statement: str) -> None:
        self._connection.execute(f"CREATE OR REPLACE TEMP TABLE {table} AS {statement}")

    def begin(self, run: RunSettings) -> None:
        self._run = run
        self.replace("readings_before", "FROM trend_readings")
        self.replace(
            "stages", f"SELECT {_KEY}, '' AS stage FROM trend_readings LIMIT 0"
        )

    def night(self, run: RunSettings) -> None:
        self.begin(run)
        missing_points_sql = f"FROM {self._sql('station_elements')} WHERE enabled = 1 AND point_id IS NULL"
        self._create_points(
            f"SELECT DISTINCT 140, point_name, point_class, NULL, NULL, 0 {missing_points_sql}"
        )
        point_lookup_sql = "SELECT site_id, point_name, min(point_id) AS point_id FROM points WHERE site_id = 140 GROUP BY ALL"
        self._store(
            "collect",
            f"FROM {self._sql('collect_station_weather')} JOIN ({point_lookup_sql}) USING (point_name)",
        )
        self._derive()

    def corrections(self, run: RunSettings) -> None:
        self.begin(run)
        value_exprs = (
            "140 AS site_id, new_value::VARCHAR AS rd_value, new_value AS numeric_value"
        )
        self._store(
            "replay",
            f"SELECT *, {value_exprs} FROM {self._sql('replay_response_archive')}",
        )
        self._store("updates", f"FROM {self._sql('upsert_trend_updates')}")
        self._derive()

    def written(self, value_exprs: str, condition: str = "true") -> pa.Table:
        """Return the rows written by the last run. ``value_exprs`` may reference the current (``r``) and previous (``old``) reading."""
        return self.query(f"""
            SELECT stage, r.site_id, CASE WHEN r.point_id < {FIRST_NEW_ID} THEN r.point_id END AS point_id,
                point_name, building_id, date_value, time_value, {value_exprs}
            FROM stages JOIN trend_readings r USING ({_KEY}) LEFT JOIN readings_before old USING ({_KEY})
            JOIN points p ON p.point_id = r.point_id
            WHERE {condition}
        """)

    def _sql(self, query_name: str) -> str:
        date_range_template = "DATE '{0.first_date}' AND DATE '{0.last_date}'"
        return f"({sql_for(query_name).replace(date_range_template.format(RUN), date_range_template.format(self._run))})"

    def _derive(self) -> None:
        self._store("degree_days", f"FROM {self._sql('refresh_degree_days')}")
        columns = "site_id, point_name, point_class, building_id, point_type, hidden"
        self._create_points(f"SELECT {columns} FROM {self._sql('new_alias_points')}")
        self._store("alias", f"FROM {self._sql('alias_writes')}")

    def _create_points(self, missing_points_sql: str) -> None:
        max_id_sql = f"(SELECT greatest(max(point_id), {FIRST_NEW_ID}) FROM points)"
        new_points_sql = f"SELECT {max_id_sql} + row_number() OVER (ORDER BY point_name), * FROM ({missing_points_sql})"
        self._connection.execute(f"INSERT INTO points {new_points_sql}")

    def _store(self, stage: str, source_sql: str) -> None:
        self.replace("incoming", source_sql)
        self._upsert("trend_readings", _KEY, "rd_value, numeric_value")
        self._upsert("stages", _KEY, f"'{stage}'")
        if self._keep_markers:
            self._upsert("point_daily", "point_id, date_value", str(self._run.marker))

    def _upsert(self, table: str, key_columns: str, value_exprs: str) -> None:
        unmatched_sql = f"FROM {table} ANTI JOIN incoming USING ({key_columns})"
        self.replace(
            table,
            f"{unmatched_sql} UNION ALL SELECT DISTINCT {key_columns}, {value_exprs} FROM incoming",
        )
