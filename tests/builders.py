"""Small raw logs and call rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from calltrace.sources.logs import LOG_LINE_SCHEMA

CALL_DDL = (
    "vehicle_id STRING, function_name STRING, start_time TIMESTAMP_NTZ, "
    "function_duration DECIMAL(18,5), log_date DATE"
)


def epoch(day: str, seconds: float) -> str:
    base = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp()
    return f"{base + seconds:.6f}"


def raw_day(day: str, file_name: str, vehicle: str = "V1") -> list[tuple]:
    """One day's raw lines: a nested call, a lost end, a stray end and one bad line."""
    key = day.replace("-", "")
    lines = [
        (vehicle, "plan_route", "start", epoch(day, 10)),
        (vehicle, "plan_route", "start", epoch(day, 11)),
        (vehicle, "plan_route", "end", epoch(day, 12.5)),
        (vehicle, "plan_route", "end", epoch(day, 20)),
        (vehicle, "read_sensor", "end", epoch(day, 21)),
        (vehicle, "read_sensor", "start", epoch(day, 30)),
        (vehicle, "read_sensor", "heartbeat", epoch(day, 31)),
        (vehicle, "localize", "start", "n/a"),
    ]
    return [(key, file_name, i + 1, *line) for i, line in enumerate(lines)]


def write_raw(spark, rows: list[tuple], path: str, mode: str = "overwrite") -> None:
    spark.createDataFrame(rows, LOG_LINE_SCHEMA).coalesce(1).write.mode(mode).parquet(path)


def call(vehicle: str, function: str, start: str, duration: str | None, day: str) -> tuple:
    return (
        vehicle,
        function,
        dt.datetime.fromisoformat(start),
        None if duration is None else Decimal(duration),
        dt.date.fromisoformat(day),
    )
