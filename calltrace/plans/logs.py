"""Jobs over the raw logs, each taking a session and the folder that holds the tables.

``root`` is a folder with ``log_events.parquet`` (one row per raw CSV data
line) and ``log_files.parquet`` (whole uploaded files).  Each job returns a
DataFrame; nothing runs until the caller acts on it, apart from a count of the
lines that are to be paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrace.functions import columns as C
from calltrace.operators import pairing, quality, sessions
from calltrace.schema import conform, read_table
from calltrace.sources import logs

EVENT_OUT = ["file_name", "line_no", "log_date", "vehicle_id", "function_name", "event", "ts_us"]
LEVEL_OUT = [*EVENT_OUT, "balance", "level", "next_ts_us"]


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_events")


def events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every raw line, with reject reasons."""
    return logs.type_log_lines(log_lines(spark, root))


def valid(spark: SparkSession, root: str) -> DataFrame:
    return logs.valid_events(events(spark, root))


# --- reading -----------------------------------------------------------------


def read_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines typed with a declared schema; invalid lines carry a reason."""
    return events(spark, root).select(*logs.EVENT_COLUMNS)


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Whole CSV files parsed by header name into typed events with reject reasons."""
    return logs.parse_log_files(read_table(spark, root, "log_files"))


def scan_csv_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV file's data lines as typed rows, columns taken by header name."""
    return logs.scan_csv_files(read_table(spark, root, "log_files"))


def scan_log_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The parsed lines of one collection day folder only, by default the latest."""
    files = read_table(spark, root, "log_files")
    if day is None:
        latest = files.agg(F.max(C.day_from_path("path"))).first()[0]
        if latest is None:
            raise FileNotFoundError("no raw_logs folder")
        day = latest.isoformat()
    return logs.scan_day_files(files, day)


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Raw time text, its microseconds and the zone-free timestamp."""
    lines = log_lines(spark, root)
    us = C.epoch_text_to_micros("timestamp")
    return lines.select(
        "file_name",
        "line_no",
        F.col("timestamp").alias("raw"),
        us.alias("ts_us"),
        C.micros_to_timestamp(us).alias("start_time"),
    )


def day_key(spark: SparkSession, root: str) -> DataFrame:
    """Each collection folder name, its date, and the date written back as a folder name."""
    days = log_lines(spark, root).select(F.col("log_day").alias("folder")).distinct()
    parsed = days.withColumn("log_date", C.day_from_key("folder"))
    return parsed.withColumn("back", C.day_key("log_date"))


def event_delta(spark: SparkSession, root: str) -> DataFrame:
    """+1 for an exact start and -1 for anything else, for every line."""
    ev = pairing.with_delta(events(spark, root))
    return ev.select(*EVENT_OUT, F.col("delta").cast("int"))


# --- pairing stages --------------------------------------------------------------


def _unfiltered(spark: SparkSession, root: str) -> DataFrame:
    return events(spark, root).where(F.col("log_date").isNotNull())


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running starts-minus-others per day, vehicle and function over all lines."""
    ev = pairing.with_balance(_unfiltered(spark, root))
    return ev.select(*EVENT_OUT, F.col("delta").cast("int"), "balance")


def nesting_level(spark: SparkSession, root: str) -> DataFrame:
    """Level shared by a start and its closing end, over all lines."""
    ev = pairing.with_level(pairing.with_balance(_unfiltered(spark, root)))
    return ev.select(*EVENT_OUT, "balance", "level")


def next_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Time of the next line at the same level, over all lines."""
    ev = pairing.level_events(_unfiltered(spark, root))
    return ev.select(*EVENT_OUT, "level", "next_ts_us")


def event_levels(spark: SparkSession, root: str) -> DataFrame:
    """Balance, level and next same-level time of every valid event."""
    return pairing.level_events(valid(spark, root)).select(*LEVEL_OUT)


def filter_start_events(spark: SparkSession, root: str) -> DataFrame:
    """Levelled start rows; levels were computed over starts and ends together."""
    return pairing.start_rows(pairing.level_events(valid(spark, root))).select(*LEVEL_OUT)


def call_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each levelled start with its partner's time and the duration."""
    starts = pairing.start_rows(pairing.level_events(valid(spark, root)))
    return starts.select(
        "file_name",
        "line_no",
        "ts_us",
        "next_ts_us",
        C.call_duration("ts_us", "next_ts_us").alias("function_duration"),
    )


def project_calls(spark: SparkSession, root: str) -> DataFrame:
    """Levelled start rows reduced to the call columns."""
    starts = pairing.start_rows(pairing.level_events(valid(spark, root)))
    return pairing.project_calls(starts)


def event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Valid events numbered per day and vehicle in time order."""
    return pairing.with_sequence(valid(spark, root)).select(*EVENT_OUT, "row_num")


# --- calls ---------------------------------------------------------------------


def function_calls(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid start with its duration, paired per day, vehicle and function."""
    return pairing.pair_calls(valid(spark, root))


def function_calls_of_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The calls of one collection day; only that day's lines are typed and paired."""
    lines = log_lines(spark, root).where(F.col("log_day") == day.replace("-", ""))
    return pairing.pair_calls(logs.valid_events(logs.type_log_lines(lines)))


def function_calls_unfiltered(spark: SparkSession, root: str) -> DataFrame:
    """Pairing over every line, rejects included, as the original transform pairs."""
    return pairing.pair_calls(events(spark, root))


def function_calls_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Calls straight from whole CSV files, ordered by time, path and line."""
    parsed = logs.valid_events(read_log_files(spark, root))
    return pairing.pair_calls(parsed, ties=("path", "line_no"))


def function_calls_across_days(
    spark: SparkSession, root: str, max_seconds: int = 86_400
) -> DataFrame:
    """Calls paired across day folders per vehicle and function, durations capped."""
    return pairing.pair_calls(
        valid(spark, root),
        keys=pairing.VEHICLE_FUNCTION_KEY,
        ties=("log_date", "file_name", "line_no"),
        max_seconds=max_seconds,
    )


def orphan_ends(spark: SparkSession, root: str) -> DataFrame:
    """Valid ends that close no start of their day, vehicle and function."""
    ends = pairing.orphan_end_rows(pairing.level_events(valid(spark, root)))
    return ends.select(
        "vehicle_id",
        "function_name",
        C.micros_to_timestamp("ts_us").alias("end_time"),
        "log_date",
        "file_name",
        "line_no",
    )


def nesting_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per day and function: starts, nested starts and the deepest nesting."""
    starts = pairing.start_rows(pairing.with_depth(valid(spark, root)))
    return starts.groupBy("log_date", "function_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("depth") > 1).alias("nested_calls"),
        F.max("depth").cast("int").alias("max_depth"),
    )


# --- quality -------------------------------------------------------------------


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_summary(events(spark, root))


def raw_day_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_day_inventory(events(spark, root))


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_lines(events(spark, root))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_lines(log_lines(spark, root))


def function_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.function_name_variants(log_lines(spark, root).withColumnRenamed("function", "function_name"))


def vehicle_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.vehicle_id_collisions(log_lines(spark, root))


def hot_vehicles(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    return quality.hot_vehicles(log_lines(spark, root), threshold)


def approx_hot_functions(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_hot_functions(log_lines(spark, root))


def vehicle_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.vehicle_sessions(events(spark, root))


def conform_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Unfiltered calls mapped onto the table's columns, rows that do not fit flagged."""
    return conform(function_calls_unfiltered(spark, root))
