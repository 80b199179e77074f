"""Writes and reads of calls: folders, the partitioned table, layout, exports and JDBC."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from calltrace.operators import reports
from calltrace.plans import logs as plan_logs
from calltrace.plans import tables
from calltrace.schema import CALL_COLUMNS

from builders import CALL_DDL, call, raw_day, write_raw


def _calls(spark):
    rows = [
        call("V1", "plan_route", "2024-03-01 00:00:01", "3.00000", "2024-03-01"),
        call("V1", "plan_route", "2024-03-01 00:00:01", "3.00000", "2024-03-01"),  # a repeat
        call("V2", "localize", "2024-03-01 05:00:00.25", None, "2024-03-01"),
        call("V1", "read_sensor", "2024-03-02 23:59:59.999999", "0.12345", "2024-03-02"),
        call("007", "Plan_Route", "2024-03-02 01:00:00", "0.00000", "2024-03-02"),
        call("7", "plan_route", "2024-03-03 12:00:00", "7200.5", "2024-03-03"),
    ]
    return spark.createDataFrame(rows, CALL_DDL)


def _ms(df):
    return Counter(map(tuple, df.select(*CALL_COLUMNS).collect()))


def _table(spark, tmp_path):
    name = f"calls_{uuid.uuid4().hex[:8]}"
    tables.create_calls_table(spark, name, str(tmp_path / name))
    return name


def test_parquet_round_trip_replaces_folder(spark, tmp_path):
    out = str(tmp_path / "calls")
    calls = _calls(spark)
    tables.write_calls(calls, out)
    tables.write_calls(calls, out)
    assert _ms(spark.read.parquet(out)) == _ms(calls)


def test_publish_day_leaves_other_days(spark, tmp_path):
    root = str(tmp_path / "processed")
    calls = _calls(spark)
    calls.write.partitionBy("log_date").parquet(root)
    new = spark.createDataFrame([call("V5", "x", "2024-03-02 02:00:00", "1.0", "2024-03-02")], CALL_DDL)
    tables.publish(spark, new, root, ["2024-03-02"])
    got = _ms(spark.read.parquet(root))
    expected = _ms(calls.where(F.col("log_date") != "2024-03-02")) + _ms(new)
    assert got == expected
    empty = spark.createDataFrame([], CALL_DDL)
    tables.publish(spark, empty, root, ["2024-03-03"])
    assert _ms(spark.read.parquet(root)) == expected - _ms(calls.where(F.col("log_date") == "2024-03-03"))


def test_table_create_twice_append_twice_and_width(spark, tmp_path):
    name = _table(spark, tmp_path)
    calls = _calls(spark)
    tables.append_rows(spark, name, calls)
    tables.create_calls_table(spark, name, "unused")
    assert _ms(spark.table(name)) == _ms(calls)
    tables.append_rows(spark, name, calls)
    assert _ms(spark.table(name)) == _ms(calls) + _ms(calls)
    long_id = spark.createDataFrame([call("V" * 31, "f", "2024-03-01 00:00:00", "1", "2024-03-01")], CALL_DDL)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        tables.append_rows(spark, name, long_id)
    exact = spark.createDataFrame([call("V" * 30, "f" * 40, "2024-03-01 00:00:00", "1", "2024-03-01")], CALL_DDL)
    tables.append_rows(spark, name, exact)


def test_insert_days_never_touches_other_days(spark, tmp_path):
    name = _table(spark, tmp_path)
    calls = _calls(spark)
    tables.insert_days(spark, name, calls, ["2024-03-01", "2024-03-02", "2024-03-03"])
    one = spark.createDataFrame([call("V8", "g", "2024-03-02 03:00:00", "2.0", "2024-03-02")], CALL_DDL)
    tables.insert_days(spark, name, one, ["2024-03-02"])
    assert _ms(spark.table(name)) == _ms(calls.where(F.col("log_date") != "2024-03-02")) + _ms(one)


def _files_sorted(spark, df):
    per_file = df.select(F.col("_metadata.file_path").alias("f"), "function_name", "start_time").collect()
    files = {}
    for r in per_file:
        files.setdefault(r.f, []).append((r.function_name, r.start_time))
    return files, all(v == sorted(v) for v in files.values())


def test_sorted_layout_and_compaction(spark, tmp_path):
    name = _table(spark, tmp_path)
    calls = _calls(spark)
    for _ in range(3):
        tables.append_rows(spark, name, calls)
    before, _ = _files_sorted(spark, spark.table(name))
    days = ["2024-03-01", "2024-03-02"]
    tables.compact(spark, name, days)
    after_df = spark.table(name)
    assert _ms(after_df) == Counter({k: 3 * v for k, v in _ms(calls).items()})
    after, ok = _files_sorted(spark, after_df)
    assert ok
    assert len(after) <= len(before)
    tables.compact(spark, name, days)
    assert _ms(spark.table(name)) == _ms(after_df)


def test_compaction_never_adds_files(spark, tmp_path):
    name = _table(spark, tmp_path)
    calls = _calls(spark)
    tables.append_rows(spark, name, calls.repartition(1))
    per_day = F.count_distinct("_metadata.file_path").alias("files")
    before = {r.log_date: r.files for r in spark.table(name).groupBy("log_date").agg(per_day).collect()}
    tables.compact(spark, name, [d.isoformat() for d in before], rows_per_file=1)
    after = {r.log_date: r.files for r in spark.table(name).groupBy("log_date").agg(per_day).collect()}
    assert after.keys() == before.keys() and all(after[d] <= before[d] for d in before)
    assert _ms(spark.table(name)) == _ms(calls)


def test_export_and_reload_agree_in_a_zone_with_daylight_saving(spark, tmp_path):
    rows = [
        call("V1", "plan", "2024-03-10 02:30:00", "1.5", "2024-03-10"),
        call("V1", "plan", "2024-03-10 02:59:59.000001", None, "2024-03-10"),
    ]
    unwritable = [call(None, "plan", "2024-03-10 01:00:00", "1", "2024-03-10"), call("V|1", "plan", "2024-03-10 01:00:00", "1", "2024-03-10")]
    no_day = (*rows[0][:4], None)
    no_time = (*rows[0][:2], None, *rows[0][3:])
    calls = spark.createDataFrame([*rows, *unwritable, no_day, no_time], CALL_DDL)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        refused = tables.export_delimited(spark, calls, str(tmp_path / "export"))
        assert refused.count() == 4
        back = tables.parse_exports(tables.read_exports(spark, str(tmp_path / "export")))
        assert _ms(back.select(*calls.columns)) == _ms(spark.createDataFrame(rows, CALL_DDL))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_bucketed_aggregate_has_no_exchange(spark, tmp_path):
    name = f"bucketed_{uuid.uuid4().hex[:8]}"
    tables.write_bucketed(_calls(spark), name, str(tmp_path / name), 4)
    per_function = spark.table(name).groupBy("function_name").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("function_duration").alias("total")
    )
    plan = per_function._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert per_function.count() == 4


def test_time_range_filter_reaches_scan(spark, tmp_path):
    out = str(tmp_path / "sorted")
    tables.sorted_layout(_calls(spark)).write.partitionBy("log_date").parquet(out)
    chosen = reports.calls_between(
        spark.read.parquet(out), "plan_route", "2024-03-01 00:00:00", "2024-03-02 00:00:00"
    )
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "function_name" in plan and "start_time" in plan
    assert chosen.count() == 2


def test_export_then_load_gives_back_the_rows(spark, tmp_path):
    calls = _calls(spark).union(
        spark.createDataFrame([call("V|1", "f", "2024-03-01 01:00:00", "1.0", "2024-03-01")], CALL_DDL)
    )
    root = str(tmp_path / "export")
    refused = tables.export_delimited(spark, calls, root, "|")
    assert [r.vehicle_id for r in refused.collect()] == ["V|1"]
    parsed = tables.parse_exports(tables.read_exports(spark, root, "|"))
    assert parsed.where(F.col("reject_reason").isNotNull()).count() == 0
    assert _ms(parsed) == _ms(calls.where(F.col("vehicle_id") != "V|1"))


def test_parse_exports_rejects(spark):
    text = (
        "V1|f|2024-03-01 00:00:00.5|1.00000\n"
        "\n"
        "V1|f|2024-03-01 00:00:00|NaN\n"
        "V1|f|2024-03-01 00:00:00|1.0|extra\n"
        "V1|f|yesterday|1.0\n"
        "V1|f|2024-03-01 00:00:00|\n"
    )
    files = spark.createDataFrame([("processed_export/20240301/part-0.txt", "|", text)], "path STRING, delimiter STRING, content STRING")
    got = {r.line_no: r.reject_reason for r in tables.parse_exports(files).collect()}
    assert got == {1: None, 3: "bad_duration", 4: "field_count", 5: "bad_time", 6: None}


def test_jdbc_round_trip(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    calls = _calls(spark)
    try:
        tables.write_jdbc(calls, url, "CALLS")
    except Exception as exc:  # the embedded database may be absent from the class path
        if "No suitable driver" in str(exc) or "ClassNotFound" in str(exc):
            pytest.skip("embedded Derby JDBC driver not available")
        raise
    assert _ms(tables.read_jdbc(spark, url, "CALLS")) == _ms(calls)


def test_one_day_read_prunes_partitions(spark, tmp_path):
    out = str(tmp_path / "processed")
    _calls(spark).write.partitionBy("log_date").parquet(out)
    day = spark.read.parquet(out).where(F.col("log_date") == F.lit("2024-03-02").cast("date"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert day.count() == 2


def test_calls_of_one_day_read_that_day_only(spark, tmp_path):
    lines = [row for day in ("2024-03-14", "2024-03-15") for row in raw_day(day, "a")]
    write_raw(spark, lines, str(tmp_path / "log_events.parquet"))
    calls = plan_logs.function_calls_of_day(spark, str(tmp_path), "2024-03-15")
    plan = calls._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(log_day,20240315)" in line for line in scans)
    tables.publish(spark, calls, str(tmp_path / "processed"), ["2024-03-15", "2024-03-16"])
    assert {r.log_date.day for r in spark.read.parquet(str(tmp_path / "processed")).collect()} == {15}


def test_compaction_of_many_days_keeps_files_few_and_in_order(spark, tmp_path):
    name, days = f"calls_{tmp_path.name}", ["2024-03-01", "2024-03-02", "2024-03-03"]
    tables.create_calls_table(spark, name, str(tmp_path / "table"))
    for part in range(4):
        rows = [call(f"V{i}", f"f{i % 7}", f"{day} {i % 24:02d}:00:00", "1.5", day) for day in days[: part or 3] for i in range(part, 200, 4)]
        tables.append_rows(spark, name, spark.createDataFrame(rows, CALL_DDL).coalesce(1))
    files = spark.table(name).select("log_date", F.col("_metadata.file_path").alias("file"))
    before = Counter(r.log_date for r in files.distinct().collect())
    rows = Counter(map(tuple, spark.table(name).collect()))
    tables.compact(spark, name, days[:2], rows_per_file=90)
    after = Counter(r.log_date.isoformat() for r in spark.table(name).select("log_date", F.col("_metadata.file_path").alias("file")).distinct().collect())
    assert before[dt.date(2024, 3, 1)] == 4 and 1 < after[days[0]] <= 3 and after[days[2]] == before[dt.date(2024, 3, 3)]
    assert Counter(map(tuple, spark.table(name).collect())) == rows
    spark.sql(f"DROP TABLE {name}")
