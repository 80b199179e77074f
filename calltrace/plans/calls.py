"""Reports over the calls table and the processed folder.

``root`` holds ``call_table.parquet`` (all loaded days) and
``processed_calls.parquet`` (the daily job's output).  Reads declare the
schema; filters on function, time and day reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrace.operators import reports
from calltrace.schema import read_table


def table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_table")


def processed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "processed_calls")


def function_time_range(
    spark: SparkSession,
    root: str,
    function: str = "localize",
    start: str = "2024-03-10 00:00:00",
    end: str = "2024-03-17 00:00:00",
) -> DataFrame:
    """Calls of one function that started in ``[start, end)``."""
    return reports.calls_between(table(spark, root), function, start, end)


def duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_stats(table(spark, root))


def duration_histogram(spark: SparkSession, root: str, width: str = "0.5") -> DataFrame:
    return reports.duration_histogram(table(spark, root), width)


def duration_over_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_over_time(table(spark, root))


def function_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.function_distribution(table(spark, root))


def vehicle_function_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.vehicle_function_stats(table(spark, root))


def slowest_calls(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.slowest_calls(table(spark, root), k)


def daily_duration_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_duration_trend(table(spark, root))


def open_call_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_call_rate(table(spark, root))


def distinct_vehicles_per_function(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_vehicles_per_function(table(spark, root))


def approx_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_duration_percentiles(table(spark, root))


def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_vehicles(table(spark, root))


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_concurrency(table(spark, root))


def vehicle_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.vehicle_day_summary(table(spark, root))


def function_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.function_day_rollup(table(spark, root))


def top_functions_by_time(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_functions_by_time(table(spark, root), k)


def duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_outliers(table(spark, root))


def idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.idle_gaps(table(spark, root))


def duplicate_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_rows(table(spark, root))


def load_quality_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.load_quality_check(processed(spark, root), table(spark, root))


def reconcile_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Processed output against the table's March days, per day and function."""
    march = table(spark, root).where(
        (F.col("log_date") >= F.lit("2024-03-01").cast("date"))
        & (F.col("log_date") < F.lit("2024-04-01").cast("date"))
    )
    return reports.reconcile_by_function(processed(spark, root), march)


def reconcile_exports(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines of the delimited exports against the processed calls, per day."""
    from calltrace.plans import tables

    parsed = tables.parse_exports(read_table(spark, root, "call_exports"))
    good = parsed.where(F.col("reject_reason").isNull())
    return reports.reconcile_calls(good, processed(spark, root))


def duration_shift(spark: SparkSession, root: str, split: str = "2024-03-01") -> DataFrame:
    """How far each function's durations moved from the days before ``split`` to the later ones."""
    return reports.duration_shift(table(spark, root), split)
