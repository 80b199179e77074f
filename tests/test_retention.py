"""Retired days: what their summaries still tell, and what stays of the calls table."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from builders import CALL_DDL, call
from calltrace.plans import retention, tables

DAYS = ["2024-02-28", "2024-02-29", "2024-03-01"]


@pytest.fixture()
def stored(spark, tmp_path):
    """A table of made-up calls, its rows, and a folder for summaries."""
    pick = random.Random(5)
    rows = [
        call("V1", pick.choice("fg"), f"{day} 01:00:00", None if pick.random() < 0.1 else f"{pick.lognormvariate(0, 2):.5f}", day)
        for day in DAYS
        for _ in range(4000)
    ]
    rows += [call("V1", "open", f"{DAYS[0]} 01:00:00", None, DAYS[0])] * 2
    name = f"retired_{tmp_path.name}"
    tables.create_calls_table(spark, name, str(tmp_path / "table"))
    tables.append_rows(spark, name, spark.createDataFrame(rows, CALL_DDL))
    yield name, rows, str(tmp_path / "summaries")
    spark.sql(f"DROP TABLE {name}")


def check(spark, root, rows):
    """Counts and sums are exact, and ranks of percentiles right to 1%."""
    by_function = defaultdict(list)
    for row in rows:
        by_function[row[1]].append(row)
    found = {r.function_name: r for r in retention.retired_durations(spark, root).collect()}
    assert found.keys() == by_function.keys()
    for name, calls in by_function.items():
        times = [r[3] for r in calls if r[3] is not None]
        assert tuple(found[name])[1:5] == (len({r[4] for r in calls}), len(calls), len(times), sum(times) if times else None)
        for share, value in zip((0.5, 0.95, 0.99), tuple(found[name])[5:]):
            if not times:
                assert value is None
                continue
            assert sum(t < value for t in times) / len(times) <= share + 0.01
            assert sum(t <= value for t in times) / len(times) >= share - 0.01


@pytest.mark.parametrize("cutoffs", [["2024-03-01"], ["2024-02-29", "2024-03-01", "2024-03-01"]])
def test_old_days_give_way_to_summaries(spark, stored, cutoffs):
    name, rows, root = stored
    for cutoff in cutoffs:
        retention.retire_days(spark, name, root, cutoff)
    assert Counter(map(tuple, spark.table(name).collect())) == Counter(r for r in rows if r[4].isoformat() == DAYS[2])
    check(spark, root, [r for r in rows if r[4].isoformat() != DAYS[2]])


@pytest.mark.parametrize("step", ["clear_day", "_mark"])
def test_a_run_that_stops_midway_and_late_rows_count_once(spark, stored, monkeypatch, step):
    name, rows, root = stored
    module = tables if step == "clear_day" else retention
    real = getattr(module, step)

    def stop(*args):
        if step == "clear_day" or args[2]:
            raise RuntimeError("stopped")

    monkeypatch.setattr(module, step, stop)
    with pytest.raises(RuntimeError):
        retention.retire_days(spark, name, root, "2024-03-01")
    monkeypatch.setattr(module, step, real)
    retention.retire_days(spark, name, root, "2024-03-01")
    late = [call("V2", "f", f"{DAYS[0]} 02:00:00", "7", DAYS[0])] * 3
    tables.append_rows(spark, name, spark.createDataFrame(late, CALL_DDL))
    retention.retire_days(spark, name, root, "2024-03-01")
    check(spark, root, [*late, *(r for r in rows if r[4].isoformat() != DAYS[2])])
