"""Call stacks, pairing by thread and shifts of durations on hand-worked cases and against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import defaultdict

import pytest

import builders
from calltrace.operators import reports, stacks
from calltrace.plans import traces
from calltrace.schema import CALL_SCHEMA
from calltrace.sources import logs

DAY = dt.date(2024, 3, 5)
SECOND = 1_000_000
NUMBERS = itertools.count(1)
EVENTS = (
    "log_date DATE, vehicle_id STRING, thread STRING, function_name STRING, event STRING, ts_us BIGINT, "
    "uploaded_at TIMESTAMP_NTZ, path STRING, line_no INT"
)


def line(second, event, function, thread="t1", vehicle="V1", path="a", hour=0):
    return (DAY, vehicle, thread, function, event, int(second * SECOND), dt.datetime(2024, 3, 6, hour), path, next(NUMBERS))


def found(spark, lines, chunk_seconds=3600):
    rows = stacks.call_stacks(spark.createDataFrame(lines, EVENTS), chunk_seconds).collect()
    assert len(rows) == len({r.stack for r in rows})
    return {r.stack: (r.self_us / SECOND, r.vehicles) for r in rows}


@pytest.mark.parametrize("chunk_seconds", [1, 10, 3600])
def test_nested_and_overlapping_calls(spark, chunk_seconds):
    lines = [
        line(0, "start", "plan"), line(2, "start", "route"), line(3, "start", "route"), line(5, "end", "route"),
        line(6, "end", "route"), line(30, "end", "plan"),
        # Overlap without nesting: the earlier start stays in front until it ends.
        line(40, "start", "sense"), line(42, "start", "fuse"), line(45, "end", "sense"), line(47, "end", "fuse"),
        # Another thread and a line without one have stacks of their own.
        line(2, "start", "log", "t2"), line(4, "end", "log", "t2"), line(2, "start", "log", None), line(3, "end", "log", None),
        line(0, "start", "plan", vehicle="V2"), line(1, "end", "plan", vehicle="V2"),
        # Never closed, never opened and of no length.
        line(50, "start", "lost"), line(51, "end", "stray"), line(52, "start", "brief"), line(52, "end", "brief"),
    ]
    assert found(spark, lines, chunk_seconds) == {
        "plan": (2 + 24 + 1, 2), "plan;route": (1 + 1, 1), "plan;route;route": (2, 1),
        "sense": (2, 1), "sense;fuse": (3, 1), "fuse": (2, 1), "log": (3, 1),
    }


def test_lines_of_one_instant_follow_their_upload(spark):
    lines = [
        line(0, "start", "late", path="a", hour=2), line(0, "start", "early", path="b", hour=1),
        line(1, "end", "late"), line(1, "end", "early"),
    ]
    assert found(spark, lines) == {"early;late": (1, 1)}


def test_a_call_delivered_twice_is_open_twice(spark):
    lines = [line(0, "start", "plan"), line(1, "start", "plan"), line(2, "end", "plan"), line(4, "end", "plan")]
    lines = [(*x[:8], 1 if x[4] == "start" else 2) for x in lines]
    assert found(spark, [*lines[1:3], *lines[1:3]], 1) == {"plan;plan": (1, 1)}


def test_one_call_over_years_adds_no_chunks(spark):
    year = 365 * 86_400
    lines = [line(0, "start", "idle"), line(20 * year, "end", "idle"), line(5, "start", "tick"), line(6, "end", "tick")]
    assert found(spark, lines, 1) == {"idle": (20 * year - 1, 1), "idle;tick": (1, 1)}


def test_many_lines_are_swept_by_more_tasks(spark, monkeypatch, capsys):
    """The number of tasks follows the number of lines, so that a task's memory does not; the times stay the same."""
    lines = [line(i, "start" if i % 2 == 0 else "end", "f", vehicle=f"V{i // 2 % 50}") for i in range(600)]
    few = found(spark, lines, None)
    monkeypatch.setattr(stacks.O, "TASK_ROWS", 30)
    assert found(spark, lines, None) == few == {"f": (300, 50)}
    stacks.call_stacks(spark.createDataFrame(lines, EVENTS)).explain()
    assert re.search(r"hashpartitioning\(thread#\d+, chunk#\d+L?, 20\)", capsys.readouterr().out)


def test_stacks_equal_a_look_at_every_instant(spark):
    pick = random.Random(4)
    lines = [
        line(pick.randrange(400) / 4, pick.choice(["start", "end"]), pick.choice("abc"), pick.choice(["t1", "t2", None]))
        for _ in range(600)
    ]
    started, spans = defaultdict(list), defaultdict(list)
    for _, vehicle, thread, function, event, at, _, _, number in sorted(lines, key=lambda x: (x[5], x[8])):
        if event == "start":
            started[thread, function].append((at, number))
        elif started[thread, function]:
            spans[thread].append((*started[thread, function].pop(), at, function))
    times = defaultdict(int)
    for calls in spans.values():
        for quarter in range(400):
            at = quarter * SECOND // 4
            times[";".join(f for start, _, end, f in sorted(calls) if start <= at < end)] += 1
    times.pop("", None)
    for chunk_seconds in (7, 3600):
        assert {stack: us * 4 for stack, (us, _) in found(spark, lines, chunk_seconds).items()} == times


def test_files_without_threads_and_upload_times_pass_through(spark):
    texts = {
        "raw_logs/20240305/a.csv": "Vehicle_id,THREAD,function,event,timestamp\nV1,worker-2,f,start,1\nV1,,f,start,2\n",
        "raw_logs/20240305/b.csv": 'Vehicle_id,function,event,timestamp\nV1,"f,g",start,3\nV1,f\n',
    }
    files = [(path, dt.datetime(2024, 3, 6), text) for path, text in texts.items()]
    rows = logs.parse_log_files(spark.createDataFrame(files, logs.TRACE_FILE_SCHEMA), optional=["thread"]).collect()
    assert {(r.function_name, r.thread, r.reject_reason, r.uploaded_at.day) for r in rows} == {
        ("f", "worker-2", None, 6), ("f", None, None, 6), ("f,g", None, None, 6), (None, None, "bad_line", 6),
    }


def call(function, duration, day):
    return builders.call("V1", function, "2024-02-20 00:00:00", duration, day)


def test_duration_shift_by_hand(spark):
    old, new = "2024-02-29", "2024-03-01"
    rows = [
        *[call("same", d, day) for d in ("1", "2", "2", "4") for day in (old, new)],
        *[call("slower", d, old) for d in ("1", "2")], *[call("slower", d, new) for d in ("3", "900")],
        # At most 1: half of the old and a quarter of the new calls; at most 3: all against a half.
        *[call("partly", d, old) for d in ("1", "3")], *[call("partly", d, new) for d in ("1", "2", "5", "5")],
        call("gone", "1", old), call("open", None, new), call("open", None, old),
    ]
    calls = spark.createDataFrame(rows, CALL_SCHEMA)
    shifts = {r.function_name: r for r in reports.duration_shift(calls, new).collect()}
    assert {name: r.shift for name, r in shifts.items()} == {"same": 0, "slower": 1, "partly": 0.5, "gone": None}
    assert [float(x) for x in shifts["partly"][3:5]] == [1, 2]
    assert tuple(shifts["gone"])[1:] == (1, 0, 1, None, None)


def test_duration_shift_is_the_same_with_periods_exchanged_and_times_scaled(spark):
    pick = random.Random(2)
    rows = [call(pick.choice("fg"), str(pick.randrange(1, 60)), pick.choice(["2024-02-01", "2024-03-02"])) for _ in range(300)]
    other = {"2024-02-01": dt.date(2024, 3, 2), "2024-03-02": dt.date(2024, 2, 1)}
    exchanged = [(*r[:3], r[3] * 7, other[r[4].isoformat()]) for r in rows]
    shift = [{r.function_name: r.shift for r in reports.duration_shift(spark.createDataFrame(x, CALL_SCHEMA), "2024-03-01").collect()} for x in (rows, exchanged)]
    assert shift[0] == shift[1] and len(shift[0]) == 2


def test_late_uploads_change_closed_and_new_calls(spark):
    """Made-up uploads: one file before midnight, one after it that closes a call and adds another."""
    head = "Vehicle_id,function,event,timestamp\n"
    start = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc).timestamp()
    files = [
        ("raw_logs/20240305/a.csv", dt.datetime(2024, 3, 5, 23, 59), head + f"V1,f,start,{start}\nV1,g,start,{start}\nV1,g,end,{start + 1}\n"),
        ("raw_logs/20240305/b.csv", dt.datetime(2024, 3, 6), head + f"V1,f,end,{start + 5}\nV2,f,start,{start}\n"),
        ("raw_logs/20240306/a.csv", dt.datetime(2024, 3, 6, 12), head + f"V1,f,start,{start + 86400}\n"),
        ("raw_logs/20240307/late.csv", dt.datetime(2024, 3, 9), head),
    ]
    folder = str(spark.sparkContext.getCheckpointDir()) + "/late_uploads"
    spark.createDataFrame(files, logs.TRACE_FILE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/trace_files.parquet")
    rows = {r.log_date.day: tuple(r)[1:] for r in traces.late_upload_impact(spark, folder).collect()}
    assert rows == {5: (1, 2, 3, 1, 1, 2, 1), 7: (1, 0, 0, 0, 0, 0, 0)}
