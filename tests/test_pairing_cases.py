"""Worked pairing cases, the smallest end-to-end file, and a check against a plain stack."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from calltrace.operators import pairing
from calltrace.sources import logs

EVENTS_DDL = (
    "file_name STRING, line_no INT, log_date DATE, vehicle_id STRING, function_name STRING, "
    "event STRING, ts_us BIGINT"
)
DAY = dt.date(2024, 3, 1)
BASE = 1709251200  # 2024-03-01 00:00:00 UTC in epoch seconds


def _events(spark, tokens, base=BASE):
    """Tokens like 'S1', 'E3', 'X2', 'S?' -> events of one vehicle and function in source order."""
    kinds = {"S": "start", "E": "end", "X": "heartbeat"}
    rows = []
    for i, tok in enumerate(tokens.split()):
        t = tok[1:]
        ts = None if t == "?" else (base + int(t)) * 1_000_000
        rows.append(("f.csv", i + 1, DAY, "V1", "plan_route", kinds[tok[0]], ts))
    return spark.createDataFrame(rows, EVENTS_DDL)


def _pairs(spark, tokens, chunk_seconds=3600):
    calls = pairing.pair_calls(_events(spark, tokens), chunk_seconds=chunk_seconds).collect()
    out = []
    for r in calls:
        start = None if r.start_time is None else int((r.start_time - dt.datetime(2024, 3, 1)).total_seconds())
        dur = None if r.function_duration is None else int(r.function_duration)
        out.append((start, dur))
    return sorted(out, key=lambda p: (p[0] is not None, p[0] or 0, p[1] is not None, p[1] or 0))


CASES = [
    ("S1 E3", [(1, 2)]),
    ("S1 S1 E4", [(1, None), (1, 3)]),
    ("S1 E2 S3 E7", [(1, 1), (3, 4)]),
    ("S1 S2 E4 E9", [(1, 8), (2, 2)]),
    ("S1 S2 E3 S4 E6 E9", [(1, 8), (2, 1), (4, 2)]),
    ("S1 S2 E5", [(1, None), (2, 3)]),
    ("E1 S2 E5", [(2, 3)]),
    ("E1 E2", []),
    ("S1 X2 E3", [(1, None)]),
    ("S1 S2 X3 E4 E5", [(1, 2), (2, None)]),
    ("S1 X2 S3 E4", [(1, 2), (3, 1)]),
    ("S1 E1", [(1, 0)]),
    ("S1 E2 S2 E5", [(1, 1), (2, 3)]),
    ("S1 S2 E2 E5", [(1, 4), (2, 0)]),
    ("S1 S? E3", [(None, None), (1, 2)]),
]


@pytest.mark.parametrize("tokens,expected", CASES)
@pytest.mark.parametrize("chunk", [3600, 1])
def test_worked_case(spark, tokens, expected, chunk):
    # chunk=1 puts nearly every event in its own time chunk, so pairs cross chunk borders.
    assert _pairs(spark, tokens, chunk) == sorted(
        expected, key=lambda p: (p[0] is not None, p[0] or 0, p[1] is not None, p[1] or 0)
    )


def test_smallest_file(spark):
    """The smallest end-to-end file: recursion, interleaving, a lost end, a stray end, rounding."""
    text = (
        "Vehicle_id,function,event,timestamp\n"
        "V1,plan_route,start,1577836800\n"
        "V1,read_sensor,start,1577836800.25\n"
        "V2,plan_route,start,1577836800.5\n"
        "V1,plan_route,start,1577836801\n"
        "V1,plan_route,end,1577836801.123445\n"
        "V1,plan_route,end,1577836803\n"
        "V1,read_sensor,end,1577836804\n"
        "V2,read_sensor,end,1577836805\n"
    )
    files = spark.createDataFrame([("raw_logs/20200101/part-0.csv", text)], "path STRING, content STRING")
    parsed = logs.valid_events(logs.parse_log_files(files))
    calls = pairing.pair_calls(parsed, ties=("path", "line_no")).collect()
    got = sorted((r.vehicle_id, r.function_name, r.start_time, r.function_duration) for r in calls)
    t0 = dt.datetime(2020, 1, 1)
    assert got == sorted(
        [
            ("V1", "plan_route", t0, Decimal("3.00000")),
            ("V2", "plan_route", t0 + dt.timedelta(seconds=0.5), None),
            ("V1", "plan_route", t0 + dt.timedelta(seconds=1), Decimal("0.12345")),
            ("V1", "read_sensor", t0 + dt.timedelta(seconds=0.25), Decimal("3.75000")),
        ],
        key=lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or 0),
    )
    assert all(r.log_date == dt.date(2020, 1, 1) for r in calls)


def stack_pairs(events):
    """Brute force: walk events in (time, line) order with a stack of open starts per group."""
    out = []
    groups = {}
    for e in sorted(events, key=lambda e: (e[3] is not None, e[3] or 0, e[4])):
        key = (e[0], e[1])
        stack = groups.setdefault(key, [])
        if e[2] == "start":
            stack.append(e)
        elif e[2] == "end":
            if stack:
                s = stack.pop()
                out.append((s[0], s[1], s[3], e[3] - s[3] if s[3] is not None and e[3] is not None else None))
    for stack in groups.values():
        out.extend((s[0], s[1], s[3], None) for s in stack)
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, derandomize=True, phases=(Phase.explicit, Phase.generate))
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["V1", "V2"]),
            st.sampled_from(["f", "g"]),
            st.sampled_from(["start", "start", "end", "end"]),
            st.integers(min_value=0, max_value=40),
        ),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([1, 5, 3600]),
)
def test_pairing_equals_stack(spark, raw, chunk):
    """Valid start/end logs pair exactly as a per-group stack does, whatever the chunk width."""
    events = [(v, f, ev, (BASE + t) * 1_000_000, i + 1) for i, (v, f, ev, t) in enumerate(raw)]
    rows = [("f.csv", line, DAY, v, f, ev, ts) for (v, f, ev, ts, line) in events]
    df = spark.createDataFrame(rows, EVENTS_DDL)
    calls = pairing.pair_calls(df, chunk_seconds=chunk).collect()
    got = [
        (
            r.vehicle_id,
            r.function_name,
            (int((r.start_time - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000),
            None if r.function_duration is None else int(r.function_duration * 1_000_000),
        )
        for r in calls
    ]
    assert sorted(got, key=repr) == stack_pairs(events)


def test_hot_group_spread_over_chunks(spark):
    """One group with many nested calls over several hours pairs the same at any chunk width."""
    rng = random.Random(5)
    rows, open_ = [], 0
    t = 0
    for i in range(600):
        t += rng.randint(0, 90)
        ev = "start" if (open_ == 0 or rng.random() < 0.55) else "end"
        open_ += 1 if ev == "start" else -1
        rows.append(("f.csv", i + 1, DAY, "HOT", "loop", ev, (BASE + t) * 1_000_000))
    df = spark.createDataFrame(rows, EVENTS_DDL)
    a = sorted(map(tuple, pairing.pair_calls(df, chunk_seconds=600).collect()), key=repr)
    b = sorted(map(tuple, pairing.pair_calls(df, chunk_seconds=10**7).collect()), key=repr)
    assert a == b and len(a) == sum(1 for r in rows if r[5] == "start")


def test_only_big_groups_are_cut(spark, monkeypatch):
    """A big group is spread over its hours and small ones stay whole; calls and depths are those of plain stacks."""
    rng = random.Random(6)
    events = [("HOT", "loop", rng.choice(["start", "end"]), (BASE + 30 * i) * 1_000_000, i + 1) for i in range(900)]
    events += [(f"V{i % 20}", "f", rng.choice(["start", "end"]), (BASE + 90 * i) * 1_000_000, 1000 + i) for i in range(300)]
    df = spark.createDataFrame([("f.csv", line, DAY, v, f, ev, ts) for v, f, ev, ts, line in events], EVENTS_DDL)
    monkeypatch.setattr(pairing.O, "BIG_GROUP_ROWS", 500)
    parts = {r.vehicle_id: r.parts for r in pairing.with_balance(df).groupBy("vehicle_id").agg(F.count_distinct("_grp").alias("parts")).collect()}
    assert parts.pop("HOT") > 5 and set(parts.values()) == {1}
    for chunk in (None, 600):
        calls = pairing.pair_calls(df, chunk_seconds=chunk).collect()
        got = [(r.vehicle_id, r.function_name, int((r.start_time - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000,
                None if r.function_duration is None else int(r.function_duration * 1_000_000)) for r in calls]
        assert sorted(got, key=repr) == stack_pairs(events)
        depth, open_ = {}, {}
        for vehicle, _, event, _, line in events:
            open_[vehicle] = max(0, open_.get(vehicle, 0) + (1 if event == "start" else -1))
            depth[line] = open_[vehicle]
        assert {r.line_no: r.depth for r in pairing.with_depth(df, chunk_seconds=chunk).collect()} == depth


def test_many_rows_are_spread_over_more_tasks(spark, monkeypatch):
    """The number of tasks follows the number of lines, so that a task's memory does not; the calls stay the same."""
    events = [(f"V{i % 50}", "f", "start" if i // 50 % 2 == 0 else "end", (BASE + i) * 1_000_000, i + 1) for i in range(600)]
    df = spark.createDataFrame([("f.csv", line, DAY, v, f, ev, ts) for v, f, ev, ts, line in events], EVENTS_DDL)
    few = sorted(pairing.pair_calls(df).collect())
    monkeypatch.setattr(pairing.O, "TASK_ROWS", 30)
    many = pairing.pair_calls(df)
    assert many.rdd.getNumPartitions() == 20
    assert sorted(many.collect()) == few and {r.function_duration for r in few} == {50}


@pytest.mark.parametrize("chunk", [3600, 1])
def test_null_keys_form_their_own_group(spark, chunk):
    """Unfiltered pairing: NULL vehicle and function are a group like any other."""
    rows = [
        ("f.csv", 1, DAY, None, None, "start", (BASE + 1) * 1_000_000),
        ("f.csv", 2, DAY, None, None, "start", (BASE + 2) * 1_000_000),
        ("f.csv", 3, DAY, None, None, "end", (BASE + 4) * 1_000_000),
        ("f.csv", 4, DAY, None, None, "end", (BASE + 9) * 1_000_000),
        ("f.csv", 5, DAY, "V1", None, "end", (BASE + 10) * 1_000_000),
    ]
    df = spark.createDataFrame(rows, EVENTS_DDL)
    got = sorted(int(r.function_duration) for r in pairing.pair_calls(df, chunk_seconds=chunk).collect())
    assert got == [2, 8]
