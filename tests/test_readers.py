"""Readers of raw CSV files and stored lines, on small files with the usual dirt."""

from __future__ import annotations

import datetime as dt

import builders
from calltrace.sources import logs

FILES_DDL = "path STRING, content STRING"


def _files(spark, *files):
    return spark.createDataFrame(list(files), FILES_DDL)


def test_parse_log_files_dirt(spark):
    messy = (
        "﻿Timestamp , EVENT,extra,Vehicle_ID,function\r\n"
        '1709251200.5,start,"a, b",V1,"plan,route"\r\n'
        "\r\n"
        "1709251201,end,x,V1\r\n"
        "1709251202,end,x,V1,plan_route,too_many\r\n"
        "n/a,start,x,007,localize\r\n"
        "1709251203,stop,x,7,localize"
    )
    header_only = "Vehicle_id,function,event,timestamp\n"
    no_time = "Vehicle_id,function,event\nV1,f,start\n"
    files = _files(
        spark,
        ("raw_logs/20240301/upload_a.csv", messy),
        ("raw_logs/20240301/upload_b.csv", header_only),
        ("raw_logs/20240302/upload_c.csv", no_time),
    )
    rows = {(r.path[-12:], r.line_no): r for r in logs.parse_log_files(files).collect()}
    assert set(rows) == {
        ("upload_a.csv", 1),
        ("upload_a.csv", 3),
        ("upload_a.csv", 4),
        ("upload_a.csv", 5),
        ("upload_a.csv", 6),
        ("upload_c.csv", 1),
    }
    first = rows[("upload_a.csv", 1)]
    assert (first.vehicle_id, first.function_name, first.event, first.ts_us) == (
        "V1",
        "plan,route",
        "start",
        1709251200_500000,
    )
    assert first.reject_reason is None and first.log_date == dt.date(2024, 3, 1)
    assert rows[("upload_a.csv", 3)].reject_reason == "bad_line"
    assert rows[("upload_a.csv", 3)].vehicle_id is None
    assert rows[("upload_a.csv", 4)].reject_reason == "bad_line"
    assert rows[("upload_a.csv", 5)].reject_reason == "bad_timestamp"
    assert rows[("upload_a.csv", 5)].vehicle_id == "007"
    assert rows[("upload_a.csv", 6)].reject_reason == "unknown_event"
    assert rows[("upload_c.csv", 1)].reject_reason == "missing_column"


def test_scan_csv_files_keeps_text_and_counts_header(spark):
    text = "event,Vehicle_id,timestamp,function\nstart, V1 ,1709251200,plan_route \nend,V1\n"
    rows = logs.scan_csv_files(_files(spark, ("raw_logs/20240305/upload_x.csv", text))).collect()
    by_line = {r.line_no: r for r in rows}
    assert set(by_line) == {2, 3}
    assert by_line[2].vehicle_id == " V1 " and by_line[2].function_name == "plan_route "
    assert by_line[2].file_name == "upload_x.csv" and by_line[2].log_date == dt.date(2024, 3, 5)
    assert by_line[3].function_name is None and by_line[3].ts_us is None


def test_type_log_lines_reasons(spark):
    rows = [
        ("20240301", "f", 1, "V1", "plan_route", "start", " 1709251200.1234565 "),
        ("20240301", "f", 2, "V1", "plan_route", "start", "1709251200123"),
        ("20240301", "f", 3, None, "plan_route", "end", "1709251200"),
        ("20240301", "f", 4, "V1", "plan_route", "start ", "1709251200"),
        ("20240301", "f", 5, "V" * 31, "plan_route", "end", "1709251200"),
        ("20240301", "f", 6, "V1", "f" * 40, "end", "1709251200"),
        ("20240301", "f", 7, "V1", "plan_route", "end", "NaN"),
    ]
    lines = spark.createDataFrame(rows, logs.LOG_LINE_SCHEMA)
    got = {r.line_no: (r.ts_us, r.reject_reason) for r in logs.type_log_lines(lines).collect()}
    assert got == {
        1: (1709251200_123457, None),
        2: (None, "bad_timestamp"),
        3: (1709251200_000000, "missing_vehicle"),
        4: (1709251200_000000, "unknown_event"),
        5: (1709251200_000000, "too_long"),
        6: (1709251200_000000, None),
        7: (None, "bad_timestamp"),
    }


def test_a_time_is_parsed_once(spark, tmp_path, capsys):
    """Leaving out invalid lines must not parse the text of each time again."""
    builders.write_raw(spark, builders.raw_day("2024-03-01", "a.csv"), str(tmp_path / "raw"))
    logs.valid_events(logs.read_log_events(spark, str(tmp_path / "raw"))).explain()
    assert capsys.readouterr().out.count("as decimal(18,6)") == 1


def test_scan_day_files_reads_one_folder_and_fails_on_missing(spark):
    import pytest

    files = _files(
        spark,
        ("raw_logs/20240301/upload_a.csv", "Vehicle_id,function,event,timestamp\nV1,f,start,1709337600\n"),
        ("raw_logs/20240302/upload_b.csv", "Vehicle_id,function,event,timestamp\nV1,f,end,1709251300\n"),
    )
    rows = logs.scan_day_files(files, "2024-03-02").collect()
    assert [(r.path, r.event) for r in rows] == [("raw_logs/20240302/upload_b.csv", "end")]
    plan = logs.scan_day_files(files, "2024-03-02")._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith" in plan
    with pytest.raises(FileNotFoundError):
        logs.scan_day_files(files, "2024-03-09")


def test_read_csv_folders_infers_or_keeps_text(spark, tmp_path):
    day = tmp_path / "raw_logs" / "20240301"
    day.mkdir(parents=True)
    (day / "upload_a.csv").write_text(
        "Vehicle_id,function,event,timestamp\n007,f,start,1709251200.5\n7,f,end,1709251201\n"
    )
    inferred = logs.read_csv_folders(spark, [str(day)], infer_schema=True).collect()
    assert sorted(r.Vehicle_id for r in inferred) == [7, 7]  # inference merges '007' and '7'
    text = logs.read_csv_folders(spark, [str(day)]).collect()
    assert sorted(r.Vehicle_id for r in text) == ["007", "7"]
    assert {r.log_date.isoformat() for r in text} == {"2024-03-01"}


def test_inferred_types_follow_header_names(spark, tmp_path):
    files = _files(
        spark,
        ("raw_logs/20240301/a.csv", "Vehicle_id,function,event,timestamp\n007,f,start,1709251200.5\n"),
        ("raw_logs/20240302/b.csv", 'timestamp,event,"x, y",function,vehicle_ID\n1709251201,end,"1,2","say ""hi"", g",7\n'),
    )
    found = logs.infer_csv_types(logs.split_log_files(files), str(tmp_path / "typed"))
    assert dict(found.dtypes)["vehicle_id"] == "int" and dict(found.dtypes)["timestamp"] == "double"
    assert {(r.vehicle_id, r.function, r.event, r.log_date.day) for r in found.collect()} == {(7, "f", "start", 1), (7, 'say "hi", g', "end", 2)}
