"""Storage of calls: Parquet folders, the partitioned calls table, exports and JDBC.

All writes go through Spark's committers.  Replacing days uses partition
overwrites, never a delete by this code: dynamic overwrite for days that have
rows, and a static ``INSERT OVERWRITE ... PARTITION`` for a day whose new
result is empty, which Spark clears.  ``insertInto(overwrite=True)`` is used in
dynamic mode only, because in static mode it wipes every other day.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterable, Iterator
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrace.functions import columns as C
from calltrace.schema import CALL_COLUMNS, TABLE_DDL

# The processed folder holds the same columns as the table, names unbounded.
PROCESSED_DDL = (
    "vehicle_id STRING, function_name STRING, start_time TIMESTAMP_NTZ, "
    "function_duration DECIMAL(18,5), log_date DATE"
)
QUARANTINE_DDL = (
    "file_name STRING, line_no INT, vehicle_id STRING, function_name STRING, event STRING, "
    "ts_us BIGINT, reject_reason STRING, log_date DATE"
)
QUARANTINE_COLUMNS = [
    "file_name",
    "line_no",
    "vehicle_id",
    "function_name",
    "event",
    "ts_us",
    "reject_reason",
    "log_date",
]


@contextlib.contextmanager
def dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Overwrite only the partitions present in the written rows, then restore the setting."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_partitioned_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Create a Parquet table partitioned by ``log_date`` at ``location`` unless it exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl}) USING parquet "
        f"PARTITIONED BY (log_date) LOCATION '{location}'"
    )


def create_calls_table(spark: SparkSession, name: str, location: str) -> None:
    """The calls table: VARCHAR(30)/VARCHAR(40) names, DECIMAL(18,5) seconds, by day."""
    create_partitioned_table(spark, name, TABLE_DDL, location)


def create_quarantine_table(spark: SparkSession, name: str, location: str) -> None:
    create_partitioned_table(spark, name, QUARANTINE_DDL, location)


def sorted_layout(calls: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows clustered by day and function, each file sorted by function and start time.

    Range partitioning on (log_date, function_name, start_time) gives each
    file a narrow, disjoint slice of functions, so Parquet min/max statistics
    let a scan for one function and time range skip the other files.  Rows
    without ``start_time`` (such as quarantined lines) sort by ``ts_us``.
    """
    time_col = "start_time" if "start_time" in calls.columns else "ts_us"
    keys = ["log_date", "function_name", time_col]
    spread = calls.repartitionByRange(partitions, *keys) if partitions else calls.repartitionByRange(*keys)
    return spread.sortWithinPartitions(*keys)


def _table_columns(spark: SparkSession, table: str) -> list[str]:
    return [f.name for f in spark.table(table).schema.fields]


def insert_days(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    days: Iterable[str],
    days_with_rows: Iterable[str] | None = None,
) -> None:
    """Replace exactly ``days`` of a day-partitioned table with ``rows``.

    Days that have rows are replaced in one dynamic-overwrite job; each day
    listed in ``days`` but absent from ``days_with_rows`` is cleared with a
    static partition overwrite.  Other days are untouched.
    """
    days = sorted(set(days))
    with_rows = set(days if days_with_rows is None else days_with_rows)
    cols = _table_columns(spark, table)
    chosen = rows.where(F.col("log_date").isin([F.lit(d).cast("date") for d in days]))
    if with_rows:
        with dynamic_overwrite(spark):
            sorted_layout(chosen.select(*cols)).write.insertInto(table, overwrite=True)
    for day in days:
        if day not in with_rows:
            clear_day(spark, table, day)


def replace_day(spark: SparkSession, table: str, rows: DataFrame, day: str) -> None:
    """Replace one day of a day-partitioned table by ``rows`` with that day, computed once; no rows leave it empty."""
    fields = [f.name for f in spark.table(table).schema.fields if f.name != "log_date"]
    chosen = rows.where(F.col("log_date") == F.lit(day).cast("date"))
    view = f"rows_{uuid.uuid4().hex}"
    sorted_layout(chosen).select(fields).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION (log_date = DATE'{day}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def clear_day(spark: SparkSession, table: str, day: str) -> None:
    """Empty one day partition of a table."""
    replace_day(spark, table, spark.createDataFrame([], spark.table(table).schema), day)


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows by position, as a bulk load does; failures propagate."""
    cols = _table_columns(spark, table)
    rows.select(*cols).write.insertInto(table, overwrite=False)


def write_calls(calls: DataFrame, path: str) -> None:
    """Write calls as Parquet to ``path``, replacing whatever the folder held."""
    calls.select(*CALL_COLUMNS).write.mode("overwrite").parquet(path)


def publish(spark: SparkSession, calls: DataFrame, root: str, days: Iterable[str]) -> None:
    """Replace ``days`` in a processed folder partitioned by ``log_date``; others stay.

    The folder is registered as a table, whose partitions are overwritten one by
    one, also where a day's new result is empty.  Each day reads ``calls`` anew,
    so calls of many days should come from a stored table.
    """
    name = f"processed_{crc32(root.encode()):08x}"
    create_partitioned_table(spark, name, PROCESSED_DDL, root)
    for day in sorted(set(days)):
        replace_day(spark, name, calls, day)


def compact(
    spark: SparkSession, table: str, days: Iterable[str], rows_per_file: int = 5_000_000
) -> None:
    """Re-sort and merge the files of ``days`` in a day-partitioned table, all in one write.

    The chosen rows are first checkpointed to the shared checkpoint folder, so
    the overwrite never reads the files it replaces.  Each day gets about one
    file for every ``rows_per_file`` rows, but never more files than it had.
    Files hold whole hours of functions, in order, so that a scan for one
    function can skip most of them.
    """
    chosen = spark.table(table).where(F.col("log_date").isin([F.lit(d).cast("date") for d in set(days)]))
    had = chosen.groupBy("log_date").agg(F.count_distinct("_metadata.file_path").alias("had")).collect()
    if not had:
        return
    frozen = chosen.select(*_table_columns(spark, table)).checkpoint(eager=True)
    hour = F.struct("log_date", "function_name", F.date_trunc("hour", "start_time").alias("hour")).alias("hour")
    counts = frozen.groupBy(hour).agg(F.count("*").alias("rows"))
    so_far = Window.partitionBy("hour.log_date").orderBy("hour")
    in_day = Window.partitionBy("hour.log_date")
    files = F.least(F.col("had"), F.ceil(F.sum("rows").over(in_day) / rows_per_file))
    placed = counts.join(spark.createDataFrame(had).withColumnRenamed("log_date", "day"), F.col("hour.log_date") == F.col("day"))
    share = (F.sum("rows").over(so_far) - F.col("rows")) / F.sum("rows").over(in_day)
    placed = placed.select("hour", F.floor(share * files).alias("file"))
    laid = frozen.withColumn("hour", hour).join(placed, "hour").repartition(sum(r.had for r in had), "log_date", "file")
    with dynamic_overwrite(spark):
        laid.sortWithinPartitions("log_date", "function_name", "start_time").select(frozen.columns).write.insertInto(table, overwrite=True)


def write_bucketed(calls: DataFrame, name: str, location: str, buckets: int) -> None:
    """Save calls as a catalog table bucketed by function and sorted by function and start.

    Every row of a function lands in one bucket, so a per-function aggregate
    over the table reads each bucket in one task and needs no exchange.
    """
    (
        calls.select(*CALL_COLUMNS)
        .write.mode("overwrite")
        .option("path", location)
        .bucketBy(buckets, "function_name")
        .sortBy("function_name", "start_time")
        .saveAsTable(name)
    )


# --- delimited text ----------------------------------------------------------------

_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_DURATION_TEXT = r"^-?[0-9]+(\.[0-9]{1,5})?$"


def parse_exports(exports: DataFrame) -> DataFrame:
    """Delimited call exports -> typed rows by position, bad lines given a reason.

    Lines split on LF; blank lines are skipped but counted in ``line_no``.
    Fields split on the file's own delimiter, with no quoting.  A line needs
    exactly four fields: vehicle, function, start time text and a duration with
    up to five decimals (empty for NULL).
    """
    lines = exports.select(
        "path",
        "delimiter",
        F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "line"),
    ).where(F.length(F.regexp_replace("line", r"\s", "")) > 0)
    fields = F.split(F.col("line"), F.concat(F.lit("\\Q"), F.col("delimiter"), F.lit("\\E")), -1)
    parts = lines.select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), fields.alias("f")
    )
    time_text = F.col("f")[2]
    dur_text = F.col("f")[3]
    start = F.when(time_text.rlike(_TIME_TEXT), time_text.try_cast("timestamp_ntz"))
    dur_ok = (dur_text == "") | dur_text.rlike(_DURATION_TEXT)
    duration = F.when(dur_text != "", dur_text.try_cast("decimal(18,5)"))
    reason = (
        F.when(F.size("f") != 4, F.lit("field_count"))
        .when(start.isNull(), F.lit("bad_time"))
        .when(~dur_ok | ((dur_text != "") & duration.isNull()), F.lit("bad_duration"))
    )
    typed = parts.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return typed.select(
        "path",
        "line_no",
        F.when(ok, F.col("f")[0]).alias("vehicle_id"),
        F.when(ok, F.col("f")[1]).alias("function_name"),
        F.when(ok, start).alias("start_time"),
        F.when(ok, duration).alias("function_duration"),
        C.day_from_path("path").alias("log_date"),
        "reject_reason",
    )


def export_line(delimiter: str) -> F.Column:
    """One call as a delimited line: start as 'yyyy-MM-dd HH:mm:ss.ffffff', duration or empty.

    The time is written as it stands, whatever the session's time zone.
    """
    start = F.col("start_time").cast("timestamp_ntz").cast("string")
    start = F.when(F.contains(start, F.lit(".")), start).otherwise(F.concat(start, F.lit(".")))
    return F.concat_ws(
        delimiter,
        F.col("vehicle_id"),
        F.col("function_name"),
        F.rpad(start, 26, "0"),
        F.coalesce(F.col("function_duration").cast("string"), F.lit("")),
    )


def exportable(delimiter: str) -> F.Column:
    """True when a row has a day, a time and both names, and no name holds the delimiter or a line break.

    The format has no quoting and no way to write a missing name or time.
    """
    bad = F.col("log_date").isNull() | F.col("start_time").isNull()
    for c in ("vehicle_id", "function_name"):
        v = F.col(c)
        bad = bad | v.isNull() | F.coalesce(F.contains(v, F.lit(delimiter)) | v.rlike("[\r\n]"), F.lit(False))
    return ~bad


def export_delimited(
    spark: SparkSession, calls: DataFrame, root: str, delimiter: str = "|"
) -> DataFrame:
    """Write each day's exportable calls as text under ``<root>/<yyyyMMdd>/``.

    Returns the refused rows.  A day's folder is rewritten whole.  Each day is
    its own write (the folder names carry no ``key=`` prefix), reading one
    partition of a day-partitioned input.
    """
    ok = exportable(delimiter)
    days = [r[0] for r in calls.select("log_date").distinct().collect() if r[0] is not None]
    for day in sorted(days):
        chunk = calls.where((F.col("log_date") == F.lit(day)) & ok)
        chunk.select(export_line(delimiter).alias("value")).write.mode("overwrite").text(
            f"{root}/{day.strftime('%Y%m%d')}"
        )
    return calls.where(~ok).select(*CALL_COLUMNS)


def read_exports(spark: SparkSession, root: str, delimiter: str = "|") -> DataFrame:
    """Text exports under ``root`` as (path, delimiter, content) rows, one per file."""
    files = spark.read.option("wholetext", True).text(f"{root}/*/")
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"([0-9]{8}/[^/]+)$", 1)
    return files.select(
        F.concat(F.lit("processed_export/"), rel).alias("path"),
        F.lit(delimiter).alias("delimiter"),
        F.col("value").alias("content"),
    )


# --- JDBC ------------------------------------------------------------------------

JDBC_COLUMN_TYPES = (
    "vehicle_id VARCHAR(30), function_name VARCHAR(40), start_time TIMESTAMP, "
    "function_duration DECIMAL(18,5), log_date DATE"
)


def write_jdbc(calls: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append calls to a database table with the table's column types.

    Each task commits its own rows, so delivery is not atomic; a failure is
    raised.  Times are written as zone-free wall time.
    """
    writer = calls.select(*CALL_COLUMNS).write.option("createTableColumnTypes", JDBC_COLUMN_TYPES)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.jdbc(url, table, mode="append")


def read_jdbc(spark: SparkSession, url: str, table: str) -> DataFrame:
    """A calls table read back from the database, times as zone-free timestamps."""
    df = spark.read.option("preferTimestampNTZ", True).jdbc(url, table)
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        F.col(lower["vehicle_id"]).cast("string").alias("vehicle_id"),
        F.col(lower["function_name"]).cast("string").alias("function_name"),
        F.col(lower["start_time"]).cast("timestamp_ntz").alias("start_time"),
        F.col(lower["function_duration"]).cast("decimal(18,5)").alias("function_duration"),
        F.col(lower["log_date"]).cast("date").alias("log_date"),
    )

