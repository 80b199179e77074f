"""Daily jobs that start from folders of CSV files, against the same jobs on stored lines."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest

from calltrace.functions import columns as C
from calltrace.plans import jobs
from calltrace.sources import logs

from builders import raw_day, write_raw

DAYS = ["2024-03-01", "2024-03-02"]


def _write_csv(folder, day, name, rows, columns=("Vehicle_id", "function", "event", "timestamp"), end="\n", mark=""):
    """One CSV file with its columns in the given order."""
    places = [("vehicle_id", "function", "event", "timestamp").index(c.strip().lower()) for c in columns]
    lines = [",".join(columns), *(",".join(row[3:][i] for i in places) for row in rows)]
    target = folder / day.replace("-", "")
    target.mkdir(parents=True, exist_ok=True)
    (target / name).write_bytes((mark + end.join(lines) + end).encode())


@pytest.fixture()
def layouts(spark, tmp_path):
    """The same lines as CSV folders, below a folder that is named like a day, and as stored lines."""
    folder = tmp_path / "20200101" / "raw_logs"
    first, second = (raw_day(day, "upload_a.csv") for day in DAYS)
    _write_csv(folder, DAYS[0], "upload_a.csv", first)
    mixed = (" TIMESTAMP", "event", "Function ", "vehicle_ID")
    _write_csv(folder, DAYS[1], "upload_a.csv", second, mixed, end="\r\n", mark="\ufeff")
    _write_csv(folder, DAYS[1], "upload_empty.csv", [])
    write_raw(spark, first + second, str(tmp_path / "lines"))
    names = [f"t_{uuid.uuid4().hex[:8]}" for _ in range(2)]
    of_files = jobs.create_layout(spark, str(folder), str(tmp_path / "a"), names[0], csv_folders=True)
    return folder, of_files, jobs.create_layout(spark, str(tmp_path / "lines"), str(tmp_path / "b"), names[1])


def _rows(spark, table):
    return Counter(map(tuple, spark.table(table).collect()))


def test_csv_folders_give_the_same_calls_as_stored_lines(spark, layouts):
    _, of_files, of_lines = layouts
    figures = [sorted(jobs.backfill(spark, layout, DAYS[0], "2024-03-03").collect()) for layout in (of_files, of_lines)]
    assert figures[0] == figures[1] and [r.lines for r in figures[0]] == [8, 8, 0]
    assert _rows(spark, of_files.table) == _rows(spark, of_lines.table)
    assert spark.table(of_files.quarantine).count() == 4


def test_only_days_with_new_csv_files_run_again(spark, layouts):
    folder, layout, _ = layouts
    with pytest.raises(FileNotFoundError):
        jobs.run_day(spark, layout, "2024-03-09")
    jobs.run_day(spark, layout, DAYS[1])
    assert [r.log_date.isoformat() for r in jobs.catch_up(spark, layout).collect()] == DAYS[:1]
    assert jobs.days_with_new_files(spark, layout) == []
    _write_csv(folder, DAYS[0], "upload_late.csv", raw_day(DAYS[0], "upload_late.csv", vehicle="V2"))
    again = jobs.rerun_days_with_new_files(spark, layout).collect()
    assert [(r.log_date.isoformat(), r.lines, r.calls) for r in again] == [(DAYS[0], 16, 6)]


def test_day_of_plain_and_named_folders(spark):
    paths = ["raw/20240301/a.csv", "raw/day=20240301/file=a.csv/part", "raw/120240301/a.csv", "raw/20241301/a.csv"]
    found = spark.createDataFrame([(p,) for p in paths], "path string").select("path", C.day_from_path("path").alias("day")).collect()
    assert [str(dict(map(tuple, found))[p]) for p in paths] == ["2024-03-01", "2024-03-01", "None", "None"]


def test_one_large_file_is_read_in_splits(spark, tmp_path):
    """Made-up files in many small splits give the same lines as whole files do."""
    folder = tmp_path / "raw_logs"
    rows = [(None, None, None, f"V{i}", "f", "start", str(i)) for i in range(1, 4000)]
    _write_csv(folder, DAYS[0], "a large+file.csv", rows, end="\r\n", mark="﻿")
    _write_csv(folder, DAYS[0], "b.csv", [*rows[:3], (None, None, None, "", "", "", "")], (" TIMESTAMP", "event", "Function ", "vehicle_ID"))
    _write_csv(folder, DAYS[1], "only_header.csv", [])
    (folder / DAYS[1].replace("-", "") / "blank.csv").write_bytes(b"\n\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = logs.stage_csv_lines(spark, str(folder), str(tmp_path / "lines"))
        assert spark.read.parquet(str(tmp_path / "lines")).select("path", "split").distinct().count() > 10
        found = Counter(map(tuple, logs.parse_csv_lines(lines).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == Counter(map(tuple, logs.parse_log_files(logs.read_day_folders(spark, str(folder))).collect()))
    assert sum(found.values()) == len(rows) + 4


@pytest.mark.parametrize("kind", [1, 2])
def test_raw_input_is_read_once(spark, layouts, monkeypatch, kind):
    """All steps after the first one work without the raw input."""
    layout = layouts[kind]
    stage = jobs.stage_events

    def then_gone(*args):
        events = stage(*args)
        if layout.csv_folders:
            for file in layouts[0].glob("*/*.csv"):
                file.write_text("")
        else:
            os.rename(layout.raw, f"{layout.raw}-gone")
        return events

    monkeypatch.setattr(jobs, "stage_events", then_gone)
    assert [(r.lines, r.calls) for r in jobs.run_day(spark, layout, DAYS[1]).collect()] == [(8, 3)]
