"""Approximate reports stay within their stated error bounds against exact counts."""

from __future__ import annotations

import bisect
import math
import os
from collections import Counter, defaultdict

import pytest

from calltrace.plans import calls, logs
from calltrace.schema import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_hot_functions_bounds(spark, root):
    names = Counter(
        r.function for r in read_table(spark, root, "log_events").select("function").collect() if r.function is not None
    )
    n = sum(names.values())
    got = {r.function: r.approx_lines for r in logs.approx_hot_functions(spark, root).collect()}
    for name, count in names.items():
        if count / n >= 0.01:
            assert name in got
    for name, approx in got.items():
        assert names[name] / n >= 0.009
        assert abs(approx - names[name]) <= 0.001 * n and approx <= n


def test_duration_percentile_ranks(spark, root):
    values = defaultdict(list)
    for r in read_table(spark, root, "call_table").select("function_name", "function_duration").collect():
        if r.function_duration is not None:
            values[r.function_name].append(r.function_duration)
    for v in values.values():
        v.sort()
    rows = calls.approx_duration_percentiles(spark, root).collect()
    assert {r.function_name for r in rows} == set(values)
    for r in rows:
        v = values[r.function_name]
        n = len(v)
        assert r.calls == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            first, last = bisect.bisect_left(v, got) + 1, bisect.bisect_right(v, got)
            target = math.ceil(q * n)
            assert first <= last, f"{got} is not a value of {r.function_name}"
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_distinct_vehicles_within_five_percent(spark, root):
    exact = defaultdict(set)
    counts = Counter()
    for r in read_table(spark, root, "call_table").select("function_name", "log_date", "vehicle_id").collect():
        counts[(r.function_name, r.log_date)] += 1
        if r.vehicle_id is not None:
            exact[(r.function_name, r.log_date)].add(r.vehicle_id)
    rows = calls.approx_distinct_vehicles(spark, root).collect()
    assert {(r.function_name, r.log_date) for r in rows} == set(counts)
    for r in rows:
        key = (r.function_name, r.log_date)
        assert r.calls == counts[key]
        assert abs(r.vehicles - len(exact[key])) <= 0.05 * len(exact[key])
