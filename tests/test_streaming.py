"""Streaming pairing and reject counts on small files arriving in waves, with a restart."""

from __future__ import annotations

from collections import Counter

from calltrace.operators import pairing, quality
from calltrace.sources import logs
from calltrace.streaming import pairing as S

from builders import raw_day, write_raw

DAYS = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"]


def _lines():
    rows = []
    for i, d in enumerate(DAYS):
        rows += raw_day(d, f"upload_{i}.csv")
        rows += raw_day(d, f"upload_{i}b.csv", vehicle="V2")
    return rows


def test_stream_equals_batch_after_restart(spark, tmp_path):
    rows = _lines()
    source = str(tmp_path / "input")
    folders = S.StreamFolders(str(tmp_path / "stream"))
    # Later days first and one early day last: lines arrive out of order.
    waves = [[r for r in rows if r[0] in ("20240303", "20240304")], [r for r in rows if r[0] == "20240302"],
             [r for r in rows if r[0] == "20240301"]]
    for wave in waves:
        write_raw(spark, wave, source, mode="append")
        S.start_pairing(S.read_line_stream(spark, source, 1), folders, lateness_days=1).awaitTermination()
    S.finish(spark, folders)
    # Running again with nothing new must not emit anything twice.
    S.start_pairing(S.read_line_stream(spark, source, 1), folders, lateness_days=1).awaitTermination()
    S.finish(spark, folders)
    got = Counter(map(tuple, S.processed_calls(spark, folders).collect()))
    events = logs.valid_events(logs.type_log_lines(spark.createDataFrame(rows, logs.LOG_LINE_SCHEMA)))
    want = Counter(map(tuple, pairing.pair_calls(events).collect()))
    assert got == want


def test_a_first_day_without_starts_closes(spark, tmp_path):
    lines = [(d, f"{d}.csv", 1, "V1", "f", event, t) for d, event, t in (("20240301", "end", "1709290000"), ("20240305", "start", "1709640000"))]
    source, folders = str(tmp_path / "input"), S.StreamFolders(str(tmp_path / "stream"))
    write_raw(spark, lines, source, mode="append")
    S.start_pairing(S.read_line_stream(spark, source, 1), folders, lateness_days=1).awaitTermination()
    S.finish(spark, folders)
    assert [r.vehicle_id for r in S.processed_calls(spark, folders).collect()] == ["V1"]


def test_reject_counts_after_restart(spark, tmp_path):
    rows = _lines()
    source = str(tmp_path / "input")
    sink, checkpoint = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        write_raw(spark, part, source, mode="append")
        S.start_reject_counts(S.read_line_stream(spark, source, 1), sink, checkpoint).awaitTermination()
    S.start_reject_counts(S.read_line_stream(spark, source, 1), sink, checkpoint).awaitTermination()
    got = Counter(map(tuple, S.reject_counts(spark, sink).select("log_date", "reject_reason", "lines", "files").collect()))
    typed = logs.type_log_lines(spark.createDataFrame(rows, logs.LOG_LINE_SCHEMA))
    want = Counter(map(tuple, quality.reject_summary(typed).select("log_date", "reject_reason", "lines", "files").collect()))
    assert got == want


def test_a_long_run_of_late_lines_is_paired_a_few_times_only(spark, tmp_path, monkeypatch):
    """Twelve batches bring calls of one old day; it is closed again as its lines double, and once they pause."""
    source, folders = str(tmp_path / "input"), S.StreamFolders(str(tmp_path / "stream"))
    closed = []
    close_days = S.close_days
    monkeypatch.setattr(S, "close_days", lambda spark, folders, days: (closed.extend(map(str, days)), close_days(spark, folders, days)))

    def arrive(day: str, batch: int, start: int) -> None:
        lines = [(day, f"{day}_{batch}.csv", i + 1, "V1", "f", event, str(start + 10 * batch + i)) for i, event in enumerate(["start", "end"])]
        write_raw(spark, lines, source, mode="append")

    arrive("20240305", 0, 1709640000)
    for batch in range(12):
        arrive("20240301", batch, 1709290000)
    S.start_pairing(S.read_line_stream(spark, source, 1), folders, lateness_days=1).awaitTermination()
    assert 1 <= closed.count("2024-03-01") <= 5
    arrive("20240305", 1, 1709640000)
    S.start_pairing(S.read_line_stream(spark, source, 1), folders, lateness_days=1).awaitTermination()
    calls = S.processed_calls(spark, folders).where("log_date = '2024-03-01'").collect()
    assert [int(r.function_duration) for r in calls] == [1] * 12
