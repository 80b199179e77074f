"""Sessions of vehicles: log lines with no longer pause between them.

Lines fold into *parts*: one row per vehicle, function and stretch of activity,
with first and last time and counts.  Parts of one session join like lines do,
in any order and grouping, so the same step serves a day's lines, the hours of
a busy vehicle and what a stream has stored before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltrace.functions import columns as C
from calltrace.operators import ordered as O

GAP_SECONDS = 1800
PARTS_SCHEMA = "vehicle_id STRING, function_name STRING, first_us BIGINT, last_us BIGINT, lines BIGINT, starts BIGINT"


def join_parts(parts: DataFrame, keys: Sequence[str], gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join the parts of each session: one row per session and function, with ``session_us``, the session's start.

    A session ends where no part reaches to within the gap of the next one.
    """
    by_time = Window.partitionBy(*keys).orderBy("first_us", "last_us")
    reach = F.max("last_us").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = reach.isNull() | (F.col("first_us") - reach > gap_seconds * 1_000_000)
    marked = parts.withColumn("opens", F.when(opens, F.col("first_us")))
    sessions = marked.withColumn("session_us", F.max("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("vehicle_id", "session_us", "function_name").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("lines").alias("lines"), F.sum("starts").alias("starts")
    )


def session_parts(events: DataFrame, gap_seconds: int = GAP_SECONDS, chunk_seconds: int = O.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Valid lines as parts, joined within each hour, so that a busy vehicle's lines spread over many tasks."""
    lines = events.where(F.col("reject_reason").isNull()).select(
        "vehicle_id",
        "function_name",
        F.col("ts_us").alias("first_us"),
        F.col("ts_us").alias("last_us"),
        F.lit(1).alias("lines"),
        C.is_start("event").cast("int").alias("starts"),
        O.chunk_of("ts_us", chunk_seconds).alias("chunk"),
    )
    return join_parts(lines, ["vehicle_id", "chunk"], gap_seconds).drop("session_us")


def sessions(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Whole sessions from all their parts."""
    joined = join_parts(parts, ["vehicle_id"], gap_seconds).groupBy("vehicle_id", "session_us").agg(
        F.max("last_us").alias("last_us"), F.sum("lines").alias("lines"), F.count("*").alias("functions"), F.sum("starts").alias("starts")
    )
    return joined.select(
        "vehicle_id",
        C.micros_to_timestamp("session_us").alias("session_start"),
        C.micros_to_timestamp("last_us").alias("session_end"),
        "lines",
        "functions",
        "starts",
    )


def vehicle_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS, chunk_seconds: int = O.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Sessions of each vehicle's valid lines, split at gaps longer than ``gap_seconds``."""
    return sessions(session_parts(events, gap_seconds, chunk_seconds), gap_seconds)
