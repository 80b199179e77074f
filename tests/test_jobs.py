"""Daily jobs on small raw logs: re-runs, missing days, backfills, catch-up, resume and repair."""

from __future__ import annotations

import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from calltrace.plans import jobs, tables
from calltrace.operators import reports

from builders import CALL_DDL, call, raw_day, write_raw

DAYS = ["2024-03-01", "2024-03-02", "2024-03-03"]


@pytest.fixture()
def layout(spark, tmp_path):
    raw = str(tmp_path / "raw")
    rows = [r for i, d in enumerate(DAYS) for r in raw_day(d, f"upload_{i}.csv")]
    write_raw(spark, rows, raw)
    return jobs.create_layout(spark, raw, str(tmp_path / "out"), f"t_{uuid.uuid4().hex[:8]}")


def _rows(spark, table):
    return Counter(map(tuple, spark.table(table).collect()))


def test_run_day_figures_and_rerun(spark, layout):
    first = jobs.run_day(spark, layout, "2024-03-02").collect()
    assert len(first) == 1
    r = first[0]
    # 8 lines: 2 rejects (heartbeat, bad time); 3 starts, 1 open; 1 stray end.
    assert (r.lines, r.rejects, r.calls, r.open_calls, r.dropped_ends) == (8, 2, 3, 1, 1)
    assert r.duration_sum == Decimal("11.50000")
    table = _rows(spark, layout.table)
    assert {k[4].isoformat() for k in table} == {"2024-03-02"}
    again = jobs.run_day(spark, layout, "2024-03-02").collect()
    assert again == first
    assert _rows(spark, layout.table) == table
    assert spark.table(layout.quarantine).count() == 2


def test_missing_day_is_an_error(spark, layout):
    with pytest.raises(FileNotFoundError):
        jobs.run_day(spark, layout, "2024-03-09")


def test_backfill_equals_single_days_and_keeps_other_days(spark, layout):
    feb = spark.createDataFrame([call("V9", "old", "2024-02-10 01:00:00", "1.5", "2024-02-10")], CALL_DDL)
    tables.insert_days(spark, layout.table, feb, ["2024-02-10"])
    stats = jobs.backfill(spark, layout, "2024-03-01", "2024-03-04").collect()
    assert sorted(r.log_date.isoformat() for r in stats) == DAYS + ["2024-03-04"]
    empty = [r for r in stats if r.log_date.isoformat() == "2024-03-04"][0]
    assert (empty.lines, empty.calls) == (0, 0) and empty.duration_sum is None
    together = _rows(spark, layout.table)
    assert sum(1 for k in together if k[4].isoformat() == "2024-02-10") == 1
    single = Counter()
    for d in DAYS:
        single.update(map(tuple, jobs.run_day(spark, layout, d).collect()))
    assert single == Counter(map(tuple, [r for r in stats if r.log_date.isoformat() in DAYS]))
    assert _rows(spark, layout.table) == together


def test_catch_up_only_missing_days(spark, layout):
    jobs.run_day(spark, layout, "2024-03-02")
    before = spark.table(layout.table).where(F.col("log_date") == "2024-03-02").collect()
    done = jobs.catch_up(spark, layout).collect()
    assert sorted(r.log_date.isoformat() for r in done) == ["2024-03-01", "2024-03-03"]
    after = spark.table(layout.table).where(F.col("log_date") == "2024-03-02").collect()
    assert Counter(map(tuple, before)) == Counter(map(tuple, after))
    assert jobs.catch_up(spark, layout).count() == 0


def test_resume_after_stop(spark, layout, monkeypatch):
    real = jobs.process_days
    calls = {"n": 0}

    def crash_on_second(spark_, layout_, days_):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped")  # made up for the test: a crash midway
        return real(spark_, layout_, days_)

    monkeypatch.setattr(jobs, "process_days", crash_on_second)
    with pytest.raises(RuntimeError):
        jobs.resume_backfill(spark, layout, DAYS[0], DAYS[-1], batch_days=1)
    monkeypatch.setattr(jobs, "process_days", real)
    resumed = jobs.resume_backfill(spark, layout, DAYS[0], DAYS[-1], batch_days=1)
    resumed_rows = Counter(map(tuple, resumed.collect()))
    table = _rows(spark, layout.table)
    fresh = jobs.Layout(
        raw=layout.raw,
        processed=layout.processed,
        quarantine=layout.quarantine,
        table=layout.table,
    )
    whole = Counter(map(tuple, jobs.backfill(spark, fresh, DAYS[0], DAYS[-1]).collect()))
    assert resumed_rows == whole
    assert _rows(spark, layout.table) == table


def test_rerun_days_with_new_files(spark, layout):
    jobs.backfill(spark, layout, DAYS[0], DAYS[-1])
    assert jobs.days_with_new_files(spark, layout) == []
    write_raw(spark, raw_day("2024-03-02", "upload_late.csv", vehicle="V2"), layout.raw, mode="append")
    assert jobs.days_with_new_files(spark, layout) == ["2024-03-02"]
    stats = jobs.rerun_days_with_new_files(spark, layout).collect()
    assert [r.log_date.isoformat() for r in stats] == ["2024-03-02"] and stats[0].lines == 16
    assert jobs.days_with_new_files(spark, layout) == []


def test_reload_faulty_days(spark, layout):
    jobs.backfill(spark, layout, DAYS[0], DAYS[-1])
    processed = spark.table(layout.processed)
    day2 = processed.where(F.col("log_date") == "2024-03-02")
    tables.append_rows(spark, layout.table, day2)  # the day is now loaded twice
    tables.clear_day(spark, layout.table, "2024-03-03")  # and this one is missing
    check = {r.log_date.isoformat(): r.verdict for r in reports.load_quality_check(processed, spark.table(layout.table)).collect()}
    assert check == {"2024-03-01": "ok", "2024-03-02": "doubled", "2024-03-03": "missing"}
    repaired = jobs.reload_faulty_days(spark, layout.table, processed)
    verdicts = {r.verdict for r in reports.load_quality_check(processed, repaired).collect()}
    assert verdicts == {"ok"}


def test_overlapping_backfills_and_late_lines(spark, layout):
    jobs.resume_backfill(spark, layout, DAYS[0], DAYS[1], batch_days=2)
    first = jobs.resume_backfill(spark, layout, DAYS[1], DAYS[2], batch_days=2).collect()
    assert sorted(r.log_date.isoformat() for r in first) == DAYS[1:]
    write_raw(spark, raw_day(DAYS[2], "late.csv", vehicle="V7"), layout.raw, mode="append")
    second = {r.log_date: r.lines for r in jobs.resume_backfill(spark, layout, DAYS[1], DAYS[2], batch_days=2).collect()}
    assert {r.log_date: r.lines * (2 if r.log_date.isoformat() == DAYS[2] else 1) for r in first} == second
