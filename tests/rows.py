"""Test input row builders. All flights, stations and files are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from groundstop.sources.reports import COLUMN_HEADERS
from tests.support import TABLES

HEADER = ",".join(COLUMN_HEADERS.values())
PREAMBLE = [
    "Departures",
    "Airport: Somewhere, Else",
    "",
    "Carriers: all",
    "Days: all",
    "Times: local",
    "",
]
FEED_HEADER = "EventId,Type,Severity,Start,End,Precipitation,Zone,Code,Lat,Lng,City,County,State,Zip"


def at(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def departure(
    departure_id: int, time: str | datetime, origin: str = "ATL", **overrides
) -> dict:
    timestamp = at(time)
    return {
        "departure_id": departure_id,
        "carrier_code": "AA",
        "flight_date": f"{timestamp:%m/%d/%Y}",
        "flight_number": float(departure_id),
        "tail_number": "N1",
        "destination_airport": "MIA",
        "scheduled_departure_time": f"{timestamp:%H:%M}",
        "actual_departure_time": f"{timestamp:%H:%M}",
        "scheduled_elapsed_min": 120.0,
        "actual_elapsed_min": 110.0,
        "departure_delay_min": 0.0,
        "delay_weather_min": 0.0,
        "delay_late_aircraft_min": 0.0,
        "origin_airport": origin,
    } | overrides


def event(
    event_id: str,
    start: str | datetime | None,
    end: str | datetime | None = None,
    **overrides,
) -> dict:
    return {
        "event_id": event_id,
        "type": "Snow",
        "severity": "Light",
        "start_utc": at(start),
        "end_utc": at(end or start),
        "precip_in": 0.0,
        "timezone": "US/Eastern",
        "airport_code": "ATL",
    } | overrides


def example(example_id: int, delay: float = 0.0, **overrides) -> dict:
    return {
        "example_id": example_id,
        "delay_weather_min": delay,
        "origin_airport": "ATL",
        "departure_ts": datetime(2016, 1, 1, 10),
        "type": "Snow",
        "severity": "Light",
        "precip_in": 0.0,
    } | overrides


def stored_model(name: str, intercept: float, weights: list[float]) -> dict:
    return {
        "model_name": name,
        "model_type": "LIN_REG",
        "reg_param": 0.0,
        "intercept": intercept,
        "weights": weights,
    }


def record(
    number: int | str,
    time: str | datetime = "2016-01-01 10:00",
    weather_delay: int | str = 0,
) -> str:
    """Build a departure report CSV line with fields in ``HEADER`` order."""
    timestamp = at(time)
    return f"AA,{timestamp:%m/%d/%Y},{number},N1,MIA,{timestamp:%H:%M},10:05,120,110,5,10:20,15,0,{weather_delay},0,0,0"


def report(file_name: str, lines: Iterable[str], header: str = HEADER) -> list[dict]:
    """Build the rows of a report file: the preamble, the header, then ``lines``."""
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate([*PREAMBLE, header, *lines], 1)
    ]


def feed_line(
    event_id: str,
    start: str = "2016-01-01 10:10:00",
    code: str = "KATL",
    event_type: str = "Snow",
) -> str:
    return f"{event_id},{event_type},Light,{start},{start},0.5,US/Eastern,{code},33.6,-84.4,Town,County,GA,03032"


def feed(lines: Iterable[str], first_line_no: int = 1) -> list[dict]:
    return [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first_line_no)
    ]


def _create_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def create_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_create_arrow_table(table, rows), TABLES[table])


def write_table(path: Path, table: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(table, rows), path)
    return str(path)


def write_tables(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each table round-robin across ``files`` Parquet files. Omitted tables are written empty."""
    for table in TABLES:
        for part in range(files):
            write_table(
                folder / f"{table}.parquet" / f"{part}.parquet",
                table,
                tables.get(table, [])[part::files],
            )
    return str(folder)


def write_text_files(
    folder: Path, report_lines: Iterable[dict], line_ending: str = "\n"
) -> str:
    """Write report lines to one text file per ``file_name``, ordered by ``line_no``."""
    folder.mkdir(parents=True, exist_ok=True)
    lines_by_file = {}
    for row in sorted(report_lines, key=lambda row: row["line_no"]):
        lines_by_file.setdefault(row["file_name"], []).append(row["line"] + line_ending)
    for file_name, lines in lines_by_file.items():
        (folder / file_name).write_bytes("".join(lines).encode())
    return str(folder)
