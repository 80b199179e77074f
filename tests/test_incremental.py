"""The incremental per-function summary equals one pass over the whole table."""

from __future__ import annotations

from calltrace.operators import reports
from calltrace.plans import jobs

from builders import CALL_DDL, call

import pyspark.sql.functions as F


def _whole(calls):
    return calls.groupBy("function_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("function_duration").alias("completed"),
        F.sum("function_duration").cast("decimal(28,5)").alias("total_duration"),
        F.min("function_duration").alias("min_duration"),
        F.max("function_duration").alias("max_duration"),
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        F.count_distinct("log_date").alias("days"),
    )


def _rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_merge_days_one_at_a_time(spark, tmp_path):
    rows = [
        call("V1", "f", "2024-03-01 00:00:01", "1.00000", "2024-03-01"),
        call("V1", "f", "2024-03-01 00:00:01", "1.00000", "2024-03-01"),
        call("V2", "g", "2024-03-01 02:00:00", None, "2024-03-01"),
        call("V1", "f", "2024-03-02 00:00:05", "0.50000", "2024-03-02"),
        call("V3", "h", "2024-03-03 00:00:05", "9.25000", "2024-03-03"),
        call("V2", "g", "2024-03-03 03:00:00", None, "2024-03-03"),
    ]
    calls = spark.createDataFrame(rows, CALL_DDL)
    root = str(tmp_path / "summary")
    for last in ["2024-03-01", "2024-03-02", "2024-03-03"]:
        loaded = calls.where(F.col("log_date") <= last)
        summary = jobs.merge_day_figures(spark, loaded, root)
        assert _rows(summary) == _rows(_whole(loaded))
    again = jobs.merge_day_figures(spark, calls, root)
    assert _rows(again) == _rows(_whole(calls))
    g = [r for r in again.collect() if r.function_name == "g"][0]
    assert g.completed == 0 and g.total_duration is None and g.days == 2
    assert reports.duration_stats(calls).count() == again.count()
