"""Jobs over the files of loggers that record threads.

``root`` is a folder with ``trace_files.parquet``: whole CSV files, each with
the time at which its upload ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrace.functions import columns as C
from calltrace.operators import pairing, reports, stacks
from calltrace.schema import read_table
from calltrace.sources import logs


def thread_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of all files, with thread and upload time."""
    return logs.valid_events(logs.parse_log_files(read_table(spark, root, "trace_files"), optional=["thread"]))


def pairing_by_thread(spark: SparkSession, root: str) -> DataFrame:
    """One row per call, paired per thread, so that calls on different threads don't count as nested."""
    return stacks.project_thread_calls(stacks.thread_calls(thread_events(spark, root)))


def function_calls_by_file_order(spark: SparkSession, root: str) -> DataFrame:
    """One row per call; lines of one instant count in the order in which their files were uploaded."""
    return pairing.pair_calls(thread_events(spark, root), ties=stacks.UPLOAD_ORDER)


def call_stacks(spark: SparkSession, root: str) -> DataFrame:
    """Where time goes: how long each stack of nested calls was open."""
    return stacks.call_stacks(thread_events(spark, root))


def late_upload_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much files uploaded after a day's scheduled run change that day's calls.

    The run for a day starts at midnight UTC after it.
    """
    files = read_table(spark, root, "trace_files").withColumn("day", C.day_from_path("path"))
    on_time = F.col("uploaded_at") < F.date_add("day", 1).cast("timestamp_ntz")
    late = files.where(~on_time).groupBy(F.col("day").alias("log_date")).agg(F.count("*").alias("late_files"))
    events = logs.valid_events(logs.parse_log_files(files.withColumn("on_time", on_time)))
    first, final = (pairing.pair_calls(rows, ties=stacks.UPLOAD_ORDER) for rows in (events.where("on_time"), events))
    return reports.late_upload_impact(first, final, late)
