"""Pairing calls continuously from a stream of raw log lines.

Lines may arrive in any order and any batch split, so a call can only be
known final when every line of its day has arrived.  The stream therefore
works day by day:

* every micro-batch types and validates its lines, sets rejects aside in the
  quarantine and stages valid lines by day (both written per batch id, so a
  replayed batch overwrites its own output and never doubles it);
* a day is *closed* once the watermark -- the latest collection day seen so
  far minus an allowed lateness -- has passed it; closing pairs the day's
  staged lines with the batch pairing job and replaces the day's partition of
  the processed folder, together with the day's hourly duration figures;
* a line arriving for a day that is already closed re-closes that day, which
  replaces its partition again: output is corrected, never duplicated.  While
  every batch brings more lines for the day, this waits until the day's lines
  have doubled, so that a long run of late lines is not paired anew each time;
* :func:`finish` closes every day that is open or has such waiting lines, when
  the stream has ended.

The streaming query's checkpoint records which input was read, so after a
stop it resumes where it left off.  All work inside a batch is ordinary
DataFrame work planned by Catalyst; nothing is collected but a list of days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from calltrace.operators import pairing
from calltrace.sources import logs

CALLS_SCHEMA = (
    "vehicle_id STRING, function_name STRING, start_time TIMESTAMP_NTZ, "
    "function_duration DECIMAL(18,5), log_date DATE"
)
HOURLY_SCHEMA = (
    "function_name STRING, period_start TIMESTAMP_NTZ, calls BIGINT, completed BIGINT, "
    "total_duration DECIMAL(28,5), max_duration DECIMAL(18,5), log_date DATE"
)
STAGED_SCHEMA = (
    "file_name STRING, line_no INT, vehicle_id STRING, function_name STRING, event STRING, "
    "ts_us BIGINT, batch_id BIGINT, log_date DATE"
)
QUARANTINE_SCHEMA = (
    "file_name STRING, line_no INT, vehicle_id STRING, function_name STRING, event STRING, "
    "ts_us BIGINT, reject_reason STRING, batch_id BIGINT, log_date DATE"
)


@dataclass(frozen=True)
class StreamFolders:
    """Folders of one streaming pipeline, all under one root in shared storage."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly"

    @property
    def closed(self) -> str:
        return f"{self.root}/closed"


def read_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw log lines (Parquet files appearing in ``folder``) as a stream, schema declared."""
    reader = spark.readStream.schema(logs.LOG_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_days(df: DataFrame, path: str) -> None:
    """Replace the ``log_date`` partitions present in ``df`` under ``path``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .parquet(path)
    )


def hourly_figures(calls: DataFrame) -> DataFrame:
    """Per day, function and hour of start: calls, completed, duration sum and maximum.

    These partial figures add up across days (and across re-closes of other
    days) to the hourly report over all calls.
    """
    dur = "function_duration"
    return (
        calls.where(F.col("start_time").isNotNull())
        .groupBy("log_date", "function_name", F.window("start_time", "1 hour").start.alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(dur).alias("completed"),
            F.sum(dur).cast("decimal(28,5)").alias("total_duration"),
            F.max(dur).alias("max_duration"),
        )
    )


def close_days(spark: SparkSession, folders: StreamFolders, days: dict[dt.date, int]) -> None:
    """Pair the staged lines of ``days``, given with their number, and replace those days' output partitions."""
    if not days:
        return
    wanted = [F.lit(d) for d in days]
    staged = _read(spark, folders.staging, STAGED_SCHEMA).where(F.col("log_date").isin(wanted))
    calls = pairing.pair_calls(staged)
    _write_days(calls.select(*pairing.CALL_COLUMNS), folders.processed)
    written = _read(spark, folders.processed, CALLS_SCHEMA).where(F.col("log_date").isin(wanted))
    _write_days(hourly_figures(written), folders.hourly)
    marks = spark.createDataFrame(list(days.items()), "log_date DATE, lines BIGINT")
    _write_days(marks.withColumn("closed_at", F.current_timestamp()), folders.closed)


def closed_days(spark: SparkSession, folders: StreamFolders) -> dict[dt.date, int]:
    """Closed days with the number of lines that each had when it was last closed."""
    marks = _read(spark, folders.closed, "closed_at TIMESTAMP, lines BIGINT, log_date DATE")
    return {r.log_date: r.lines or 0 for r in marks.collect()}


def _staged_days(spark: SparkSession, folders: StreamFolders, batch_id: int = -1) -> dict[dt.date, Row]:
    """Per staged day, the number of its lines and of those from one batch."""
    days = _read(spark, folders.staging, STAGED_SCHEMA).where("log_date IS NOT NULL").groupBy("log_date")
    counts = days.agg(F.count("*").alias("lines"), F.count_if(F.col("batch_id") == batch_id).alias("fresh"))
    return {r.log_date: r for r in counts.collect()}


def _batch(folders: StreamFolders, lateness_days: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = logs.type_log_lines(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rejected = logs.rejected_events(typed).select(
            "file_name", "line_no", "vehicle_id", "function_name", "event", "ts_us",
            "reject_reason", "batch_id", "log_date",
        )
        valid = logs.valid_events(typed).select(
            "file_name", "line_no", "vehicle_id", "function_name", "event", "ts_us",
            "batch_id", "log_date",
        )
        # Per batch id, so that a replayed batch overwrites exactly its own rows.
        rejected.write.mode("overwrite").partitionBy("log_date").parquet(
            f"{folders.quarantine}/batch_id={batch_id}"
        )
        valid.write.mode("overwrite").partitionBy("log_date").parquet(
            f"{folders.staging}/batch_id={batch_id}"
        )
        staged = _staged_days(spark, folders, batch_id)
        if not staged:
            return
        mark = max(staged) - dt.timedelta(days=int(lateness_days))
        done = closed_days(spark, folders)

        def due(day: dt.date) -> bool:
            """New days past the watermark close; closed days that got late lines re-close."""
            lines, before = staged[day].lines, done.get(day)
            if before is None:
                return day <= mark
            return lines != before and (staged[day].fresh == 0 or lines >= 2 * before)

        close_days(spark, folders, {day: staged[day].lines for day in sorted(staged) if due(day)})

    return handle


def start_pairing(
    lines: DataFrame,
    folders: StreamFolders,
    lateness_days: int = 2,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming pairing of ``lines`` (a streaming DataFrame of raw lines).

    With ``available_now`` the query reads what has arrived and stops; with
    ``processing_time`` it keeps running on that trigger.
    """
    writer = lines.writeStream.foreachBatch(_batch(folders, lateness_days)).option(
        "checkpointLocation", folders.checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(spark: SparkSession, folders: StreamFolders) -> None:
    """End of input: close every staged day that is still open or got lines since it was closed."""
    done = closed_days(spark, folders)
    close_days(spark, folders, {day: r.lines for day, r in _staged_days(spark, folders).items() if r.lines != done.get(day)})


def processed_calls(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Calls the stream has emitted so far, one row per call."""
    return _read(spark, folders.processed, CALLS_SCHEMA).select(*pairing.CALL_COLUMNS)


def hourly_durations(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Hourly figures per function over all closed days: calls, completed, mean, max."""
    parts = _read(spark, folders.hourly, HOURLY_SCHEMA)
    agg = parts.groupBy("function_name", "period_start").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("completed").cast("bigint").alias("completed"),
        F.sum("total_duration").alias("_total"),
        F.max("max_duration").alias("max_duration"),
    )
    return agg.select(
        "function_name",
        "period_start",
        "calls",
        "completed",
        F.try_divide(F.col("_total").cast("double"), F.col("completed").cast("double")).alias(
            "mean_duration"
        ),
        "max_duration",
    )


def start_reject_counts(
    lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running counts of rejected lines per day, reason and file, kept in streaming state.

    The state holds one row per (day, reason, file), far fewer than lines.  Each
    trigger rewrites the complete, current counts to ``sink``; the checkpoint
    keeps state and input position, so a restart counts no line twice.
    """
    typed = logs.type_log_lines(lines)
    counts = (
        logs.rejected_events(typed)
        .groupBy("log_date", "reject_reason", "file_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def reject_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current rejected lines and distinct files per day and reason."""
    snap = _read(spark, sink, "log_date DATE, reject_reason STRING, file_name STRING, lines BIGINT")
    return snap.groupBy("log_date", "reject_reason").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("file_name").cast("bigint").alias("files"),
    )
