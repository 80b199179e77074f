"""Reports checked against plain Spark aggregates on small, odd rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from calltrace.operators import quality, reports

from builders import CALL_DDL, call


def test_percentile_table_equals_percentile_disc(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        fn = "hot" if i % 4 else f"f{i % 3}"
        dur = None if i % 17 == 0 else f"{rng.choice([0, 0.5, 1.25, rng.uniform(0, 9)]):.5f}"
        rows.append(call("V1", fn, f"2024-03-01 00:{i % 60:02d}:00", dur, "2024-03-01"))
    rows.append(call("V1", "all_null", "2024-03-01 01:00:00", None, "2024-03-01"))
    calls = spark.createDataFrame(rows, CALL_DDL)
    qs = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}
    got = {r.function_name: tuple(r[k] for k in qs) for r in reports.percentile_table(calls, ["function_name"], qs).collect()}
    exprs = [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY function_duration)").cast("decimal(18,5)").alias(k)
        for k, q in qs.items()
    ]
    want = {
        r.function_name: tuple(r[k] for k in qs)
        for r in calls.where(F.col("function_duration").isNotNull()).groupBy("function_name").agg(*exprs).collect()
    }
    assert got == want
    assert "all_null" not in got


def test_histogram_bins_add_up_to_completed_calls(spark):
    rows = [
        call("V1", "f", "2024-03-01 00:00:00", d, "2024-03-01")
        for d in ["0.00000", "0.49999", "0.50000", "1.00000", "7.25000", None]
    ]
    calls = spark.createDataFrame(rows, CALL_DDL)
    bins = {r.bin: (r.bin_lo, r.bin_hi, r.calls) for r in reports.duration_histogram(calls, "0.5").collect()}
    assert bins == {
        0: (Decimal("0.00000"), Decimal("0.50000"), 2),
        1: (Decimal("0.50000"), Decimal("1.00000"), 1),
        2: (Decimal("1.00000"), Decimal("1.50000"), 1),
        14: (Decimal("7.00000"), Decimal("7.50000"), 1),
    }


LINES_DDL = "log_day STRING, file_name STRING, line_no INT, vehicle_id STRING, function STRING, event STRING, timestamp STRING"


def test_duplicate_lines_compare_only_lines_whose_hash_repeats(spark, capsys):
    same = [("20240301", name, line, "V1", None, "start", "1.5") for name, line in (("a.csv", 1), ("a.csv", 2), ("b.csv", 1))]
    other = [("20240301", "a.csv", 3, None, "V1", "start", "1.5"), ("20240302", "a.csv", 4, "V1", None, "start", "1.5")]
    found = quality.duplicate_lines(spark.createDataFrame(same + other, LINES_DDL))
    assert [tuple(r) for r in found.collect()] == [("20240301", "V1", None, "start", "1.5", 3, 2)]
    found.explain()
    assert "keys=[_hash" in capsys.readouterr().out


def test_redelivered_lines_are_compared_in_runs(spark, capsys):
    """Also where a file's runs are compared apart; lines reach their task as they are, not aggregated before."""
    rows = [("20240301", "a.csv", line, "V1", None, "start", str(line)) for line in (1, 2, 9_999, 10_000, 25_000)]
    found = quality.drop_redelivered(spark.createDataFrame(rows + rows[2:4] + rows[3:4], LINES_DDL))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == [(*r, n) for r, n in zip(rows, (1, 1, 2, 3, 1))]
    found.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
