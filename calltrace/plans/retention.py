"""Retiring old days of the calls table: their rows give way to small summaries.

A summary holds counts, the exact sum and a quantile sketch of the durations of
one function and day.  Its size doesn't grow with the number of calls, and
summaries of any days can be merged.

A day is summarised, then emptied, then marked as retired, each step safe to
repeat.  Rows that arrive for a retired day later get a summary of their own, the
day's next ``part``, so that a repeated run never counts a call twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrace.plans import tables

SUMMARY_SCHEMA = "function_name STRING, calls BIGINT, completed BIGINT, total_duration DECIMAL(28,5), durations BINARY, log_date DATE, part INT"
SKETCH_SIZE = 1000  # keeps the rank of a percentile within about 0.3%
UNITS = 100_000  # durations have five decimals


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _replace_parts(rows: DataFrame, folder: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date", "part").parquet(folder)


def _mark(spark: SparkSession, root: str, parts: dict) -> None:
    if parts:
        marks = spark.createDataFrame([(True, day, part) for day, part in parts.items()], "retired BOOLEAN, log_date DATE, part INT")
        _replace_parts(marks.coalesce(1), f"{root}/retired")


def summarise(calls: DataFrame) -> DataFrame:
    """One summary per function and day; calls without an end count as such."""
    units = (F.col("function_duration") * UNITS).cast("bigint")
    return calls.groupBy("function_name", "log_date").agg(
        F.count("*").alias("calls"),
        F.count("function_duration").alias("completed"),
        F.sum("function_duration").cast("decimal(28,5)").alias("total_duration"),
        F.kll_sketch_agg_bigint(units, SKETCH_SIZE).alias("durations"),
    )


def retire_days(spark: SparkSession, table: str, root: str, cutoff: str) -> None:
    """Replace the rows of ``table`` before ``cutoff`` by summaries under the folder ``root``; other days stay."""
    old = spark.table(table).where(F.col("log_date") < F.lit(cutoff).cast("date"))
    days = {r.log_date for r in old.select("log_date").distinct().collect()}
    summaries = _stored(spark, f"{root}/summaries", SUMMARY_SCHEMA).groupBy("log_date").agg(F.max("part"))
    retired = _stored(spark, f"{root}/retired", "retired BOOLEAN, log_date DATE, part INT").groupBy("log_date").agg(F.max("part"))
    written, marked = (dict(map(tuple, frame.collect())) for frame in (summaries, retired))
    # A run that stopped after it had emptied a day has only left out the mark.
    _mark(spark, root, {day: part for day, part in written.items() if marked.get(day, -1) < part and day not in days})
    if days:
        parts = {day: marked.get(day, -1) + 1 for day in days}
        numbers = spark.createDataFrame(list(parts.items()), "log_date DATE, part INT")
        _replace_parts(summarise(old).join(F.broadcast(numbers), "log_date"), f"{root}/summaries")
        for day in sorted(days):
            tables.clear_day(spark, table, day.isoformat())
        _mark(spark, root, parts)


def retired_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long each function took on the retired days, from the summaries alone; percentiles are approximate."""
    merged = _stored(spark, f"{root}/summaries", SUMMARY_SCHEMA).groupBy("function_name").agg(
        F.count_distinct("log_date").alias("days"),
        F.sum("calls").alias("calls"),
        F.sum("completed").alias("completed"),
        F.sum("total_duration").cast("decimal(28,5)").alias("total_duration"),
        F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations"),
    )

    def percentile(share: float) -> F.Column:
        units = F.when(F.col("completed") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(share)))
        return (units.cast("decimal(18,0)") / UNITS).cast("decimal(18,5)")

    shares = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return merged.select("function_name", "days", "calls", "completed", "total_duration", *[percentile(q).alias(c) for c, q in shares.items()])
