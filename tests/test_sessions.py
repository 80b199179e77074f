"""Sessions kept by a stream equal those of all lines, whatever the order in which lines arrive."""

from __future__ import annotations

import random

import pytest

import builders
from calltrace.operators.sessions import vehicle_sessions
from calltrace.sources import logs
from calltrace.streaming import pairing, sessions

MINUTE = 60


def raw(vehicle, minute, function="f", event="start", day="2024-03-05", number=1):
    return (day.replace("-", ""), "file", number, vehicle, function, event, builders.epoch(day, minute * MINUTE))


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def arrive(spark, folder, root, lines):
    """Let the lines arrive, and run the stream until it has read them."""
    builders.write_raw(spark, lines, folder, mode="append")
    sessions.start_sessions(pairing.read_line_stream(spark, folder), root).awaitTermination()
    return [tuple(r)[3:] for r in sorted(sessions.current_sessions(spark, root).collect(), key=lambda r: (r.vehicle_id, r.session_start))]


def test_late_lines_extend_join_and_start_sessions(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    # Each tuple: lines, functions, starts.
    assert arrive(spark, folder, root, [raw("V1", 0), raw("V1", 100, "g")]) == [(1, 1, 1), (1, 1, 1)]
    # Five days on, both sessions are closed.
    later = raw("V1", 0, day="2024-03-10")
    assert arrive(spark, folder, root, [later]) == [(1, 1, 1)] * 3
    still_open = [r for r in sessions._parts(spark, root).where("open AND batch_id = 1").collect()]
    assert len(still_open) == 1
    assert arrive(spark, folder, root, [raw("V1", 30, "f", "end")]) == [(2, 1, 1), (1, 1, 1), (1, 1, 1)]
    assert arrive(spark, folder, root, [raw("V1", 60), raw("V1", 75, "h")]) == [(5, 3, 4), (1, 1, 1)]
    assert arrive(spark, folder, root, [raw("V1", 131)]) == [(5, 3, 4), (1, 1, 1), (1, 1, 1)]


def test_any_order_of_arrival_gives_the_sessions_of_all_lines(spark, tmp_path):
    pick = random.Random(7)
    days = ["2024-03-05", "2024-03-06", "2024-03-07"]
    lines = [raw(pick.choice(["V1", "V2"]), pick.randrange(1440), pick.choice("fgh"), pick.choice(["start", "end", "stop"]), pick.choice(days), i) for i in range(150)]
    ahead = ("20240305", "file", 1, "V1", "f", "start", builders.epoch("2090-01-01", 0))  # a clock that runs far ahead
    lines += [ahead, lines[0], lines[0]]
    expected = rows(vehicle_sessions(logs.type_log_lines(spark.createDataFrame(lines, logs.LOG_LINE_SCHEMA))))
    pick.shuffle(lines)
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(0, len(lines), 40):
        arrive(spark, folder, root, lines[i : i + 40])
    assert rows(sessions.current_sessions(spark, root)) == expected


def test_a_batch_that_fails_midway_counts_once(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, folder, root, [raw("V1", 0)])
    batch = sessions._batch

    def failing(*args):
        def handle(frame, batch_id):
            batch(*args)(frame, batch_id)
            raise RuntimeError("stopped before the batch was recorded")

        return handle

    monkeypatch.setattr(sessions, "_batch", failing)
    with pytest.raises(Exception, match="stopped before"):
        arrive(spark, folder, root, [raw("V1", 5), raw("V1", 90)])
    monkeypatch.setattr(sessions, "_batch", batch)
    assert arrive(spark, folder, root, [raw("V1", 200)]) == [(2, 1, 2), (1, 1, 1), (1, 1, 1)]


def test_no_lines_give_no_sessions(spark, tmp_path):
    assert sessions.current_sessions(spark, str(tmp_path / "nothing")).count() == 0
