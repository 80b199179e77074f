"""Daily jobs: raw lines of collection days -> quarantine, processed folder, calls table.

A job validates the days' lines, sets rejects aside in the quarantine, pairs
the valid lines per day, vehicle and function, replaces those days in the
processed folder, and then replaces the same days of the calls table from the
processed rows just written (a written table, so the pairing never runs
twice).  Every write is a partition overwrite of exactly the chosen days, so a
re-run, a retry after a lost executor, or a restarted backfill leaves the same
state and never doubles a day.

Each job returns one row per processed day: lines read, rejects, calls,
calls without an end, ends that closed no start, and the duration sum.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltrace.functions import columns as C
from calltrace.operators import pairing, reports
from calltrace.plans import tables
from calltrace.sources import logs

STATS_SCHEMA = T.StructType(
    [
        T.StructField("log_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("rejects", T.LongType()),
        T.StructField("calls", T.LongType()),
        T.StructField("open_calls", T.LongType()),
        T.StructField("dropped_ends", T.LongType()),
        T.StructField("duration_sum", T.DecimalType(28, 5)),
    ]
)
STATS_COLUMNS = [f.name for f in STATS_SCHEMA.fields]


@dataclass(frozen=True)
class Layout:
    """Where a pipeline reads and writes.

    ``raw`` is the stored raw lines (Parquet with ``log_day``) or, with
    ``csv_folders``, a folder of ``yyyyMMdd`` folders with CSV files; ``processed``,
    ``quarantine`` and ``table`` are catalog tables partitioned by ``log_date``;
    ``progress`` is a folder where a resumable backfill records finished days;
    ``manifest`` is a folder, partitioned by day, listing the raw files each
    day's last run read.
    """

    raw: str
    processed: str
    quarantine: str
    table: str
    progress: str | None = None
    manifest: str | None = None
    csv_folders: bool = False


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the session's shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return f"{base.rstrip('/')}/calltrace/{name}-{uuid.uuid4().hex[:12]}"


def create_layout(spark: SparkSession, raw: str, root: str, prefix: str, csv_folders: bool = False) -> Layout:
    """Create the processed, quarantine and calls tables under ``root``."""
    layout = Layout(
        raw=raw,
        processed=f"{prefix}_processed",
        quarantine=f"{prefix}_quarantine",
        table=f"{prefix}_calls",
        progress=f"{root}/progress",
        manifest=f"{root}/manifest",
        csv_folders=csv_folders,
    )
    tables.create_partitioned_table(spark, layout.processed, tables.PROCESSED_DDL, f"{root}/processed")
    tables.create_quarantine_table(spark, layout.quarantine, f"{root}/quarantine")
    tables.create_calls_table(spark, layout.table, f"{root}/table")
    return layout


def _day_list(first: str, last: str) -> list[str]:
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def _raw_files(spark: SparkSession, layout: Layout, days: list[str] | None = None) -> DataFrame:
    """The (log_date, file_name) pairs of the days' raw input, or of all days; pairs can repeat.

    Only names are read, and CSV files without lines count too.
    """
    if layout.csv_folders:
        files = logs.read_day_folders(spark, layout.raw, days)
        return files.select(C.day_from_path("path").alias("log_date"), F.col("path").alias("file_name"))
    return _raw_lines(spark, layout, days).select(C.day_from_key("log_day").alias("log_date"), "file_name")


def _raw_lines(spark: SparkSession, layout: Layout, days: list[str] | None) -> DataFrame:
    lines = logs.read_log_lines(spark, layout.raw)
    return lines if days is None else lines.where(F.col("log_day").isin([d.replace("-", "") for d in days]))


def stage_events(spark: SparkSession, layout: Layout, days: list[str]) -> DataFrame:
    """Typed events of the days, stored in the shared folder, so that all later steps read the raw input once."""
    work = workspace(spark, "events")
    if layout.csv_folders:
        events = logs.parse_csv_lines(logs.stage_csv_lines(spark, layout.raw, f"{work}/lines", days)).withColumnRenamed("path", "file_name")
    else:
        events = logs.type_log_lines(_raw_lines(spark, layout, days))
    events.write.parquet(f"{work}/typed")
    return spark.read.schema(events.schema).parquet(f"{work}/typed")


def _event_figures(events: DataFrame) -> DataFrame:
    valid = F.col("reject_reason").isNull()
    return events.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("rejects"),
        F.count_if(valid & C.is_start("event")).alias("valid_starts"),
        F.count_if(valid & C.is_end("event")).alias("valid_ends"),
    )


def _stats(spark: SparkSession, figures: DataFrame, processed: DataFrame, days: list[str]) -> DataFrame:
    """One row per day of ``days``; zeros and a NULL sum for days without lines."""
    calls = processed.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("function_duration").isNull()).alias("open_calls"),
        F.sum("function_duration").cast("decimal(28,5)").alias("duration_sum"),
    )
    wanted = spark.range(1).select(
        F.explode(F.array(*[F.lit(d).cast("date") for d in days])).alias("log_date")
    )
    joined = wanted.join(figures, "log_date", "left").join(calls, "log_date", "left")
    zero = F.lit(0).cast("bigint")
    calls_n = F.coalesce(F.col("calls"), zero)
    open_n = F.coalesce(F.col("open_calls"), zero)
    return joined.select(
        "log_date",
        F.coalesce(F.col("lines"), zero).alias("lines"),
        F.coalesce(F.col("rejects"), zero).alias("rejects"),
        calls_n.alias("calls"),
        open_n.alias("open_calls"),
        (F.coalesce(F.col("valid_ends"), zero) - (calls_n - open_n)).alias("dropped_ends"),
        F.col("duration_sum"),
    )


def process_days(spark: SparkSession, layout: Layout, days: list[str], required: bool = False) -> DataFrame:
    """Run the daily job for ``days`` together; each day is handled as if run alone.

    Pairing keys include the day, so days never affect each other.  Days with
    no lines, or whose result is empty, end with empty partitions; if input is
    ``required``, none at all is an error.  CSV files are listed first: one that
    arrives meanwhile counts as new the next time.
    """
    days = sorted(set(days))
    if not days:
        return spark.createDataFrame([], STATS_SCHEMA)
    listed = _raw_files(spark, layout, days) if layout.csv_folders else None
    events = stage_events(spark, layout, days)
    files = events.select("log_date", "file_name") if listed is None else listed
    if required and files.isEmpty():
        raise FileNotFoundError(f"no raw input for collection day {', '.join(days)}")
    counted = _event_figures(events)
    figures = counted.collect()
    with_rejects = [r["log_date"].isoformat() for r in figures if r["rejects"] > 0]
    with_calls = [r["log_date"].isoformat() for r in figures if r["valid_starts"] > 0]

    rejected = logs.rejected_events(events).select(*tables.QUARANTINE_COLUMNS)
    tables.insert_days(spark, layout.quarantine, rejected, days, with_rejects)

    calls = pairing.pair_calls(logs.valid_events(events))
    tables.insert_days(spark, layout.processed, calls, days, with_calls)

    written = spark.table(layout.processed).where(
        F.col("log_date").isin([F.lit(d).cast("date") for d in days])
    )
    tables.insert_days(spark, layout.table, written, days, with_calls)
    if layout.manifest:
        _record_files(files, layout.manifest, days)
    return _stats(spark, spark.createDataFrame(figures, counted.schema), written, days)


def _record_files(files: DataFrame, manifest: str, days: list[str]) -> None:
    """Replace the days' entries of the manifest with the files this run read."""
    present = files.distinct().where(F.col("log_date").isin([F.lit(d).cast("date") for d in days]))
    (
        present.repartition(1, "log_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .parquet(manifest)
    )


def _manifest(spark: SparkSession, manifest: str) -> DataFrame:
    try:
        return spark.read.schema("file_name STRING, log_date DATE").parquet(manifest)
    except AnalysisException:
        return spark.createDataFrame([], "file_name STRING, log_date DATE")


def file_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Number of raw files that the last run of each day read, as (log_date, files)."""
    if not layout.manifest:
        raise ValueError("counting files needs a manifest folder")
    return _manifest(spark, layout.manifest).groupBy("log_date").agg(F.count("*").alias("files"))


def run_day(spark: SparkSession, layout: Layout, day: str) -> DataFrame:
    """Daily job for one collection day; a day without raw input is an error."""
    return process_days(spark, layout, [day], required=True)


def backfill(spark: SparkSession, layout: Layout, first: str, last: str) -> DataFrame:
    """Every day from ``first`` to ``last`` inclusive, each as its own daily run, in one job."""
    return process_days(spark, layout, _day_list(first, last))


def catch_up(spark: SparkSession, layout: Layout) -> DataFrame:
    """Process the raw days that have no rows in the calls table yet."""
    raw_days = _raw_files(spark, layout).select("log_date").where("log_date is not null").distinct()
    loaded = spark.table(layout.table).select("log_date").distinct()
    todo = raw_days.join(loaded, "log_date", "left_anti")
    days = [r[0].isoformat() for r in todo.collect()]
    return process_days(spark, layout, days)


def days_with_new_files(spark: SparkSession, layout: Layout) -> list[str]:
    """Collection days holding a raw file that the day's last run did not read.

    A day never run counts too: all its files are new.  The comparison is an
    anti join of the distinct (day, file) pairs, a few rows per file.
    """
    if not layout.manifest:
        raise ValueError("finding new files needs a manifest folder")
    raw = _raw_files(spark, layout).where("log_date is not null").distinct()
    new = raw.join(_manifest(spark, layout.manifest), ["log_date", "file_name"], "left_anti")
    return sorted(r[0].isoformat() for r in new.select("log_date").distinct().collect())


def rerun_days_with_new_files(spark: SparkSession, layout: Layout) -> DataFrame:
    """Re-process exactly the days whose folders received files since they last ran."""
    return process_days(spark, layout, days_with_new_files(spark, layout))


def raw_day_range(spark: SparkSession, layout: Layout) -> tuple[str, str] | None:
    """First and last collection day present in the raw lines."""
    days = _raw_files(spark, layout)
    lo, hi = days.agg(F.min("log_date"), F.max("log_date")).collect()[0]
    return None if lo is None else (lo.isoformat(), hi.isoformat())


def _finished(spark: SparkSession, backfill: str) -> tuple[int, set[str]]:
    """The last run of a backfill and the days that it has finished."""
    try:
        done = spark.read.schema("run INT, log_date DATE").parquet(backfill).distinct().collect()
    except AnalysisException:
        return 0, set()
    last = max((r.run for r in done), default=0)
    return last, {r.log_date.isoformat() for r in done if r.run == last}


def resume_backfill(
    spark: SparkSession, layout: Layout, first: str, last: str, batch_days: int = 7, max_batches: int | None = None
) -> DataFrame:
    """A backfill that records each finished batch of days and skips them when restarted.

    A batch's figures are written to the progress folder only after all its
    partitions are replaced; a batch cut short is simply redone, and because
    every write replaces whole days, redoing never doubles or half-writes a
    day.  Every range has progress of its own.  Once a run has finished all its
    days, the next call starts a new run, which takes in lines that arrived
    meanwhile.  The result equals one uninterrupted run.  With ``max_batches``,
    such as for one night's window, a call stops after that many batches.
    """
    if not layout.progress:
        raise ValueError("a resumable backfill needs a progress folder")
    days = _day_list(first, last)
    backfill = f"{layout.progress}/{first}_{last}"
    run, done = _finished(spark, backfill)
    if done >= set(days):
        run, done = run + 1, set()
    batches = [[d for d in days[i : i + batch_days] if d not in done] for i in range(0, len(days), batch_days)]
    for batch in [b for b in batches if b][:max_batches]:
        stats = process_days(spark, layout, batch)
        stats.write.mode("overwrite").parquet(f"{backfill}/run={run}/batch={batch[0]}")
    return spark.read.schema(STATS_SCHEMA).parquet(f"{backfill}/run={run}").select(*STATS_COLUMNS)


def reload_faulty_days(spark: SparkSession, table: str, processed: DataFrame) -> DataFrame:
    """Replace each day the load check flags with that day's processed rows."""
    check = reports.load_quality_check(processed, spark.table(table))
    faulty = check.where(F.col("verdict").isin("missing", "doubled", "mismatch"))
    days = [r[0].isoformat() for r in faulty.select("log_date").collect()]
    if days:
        tables.insert_days(spark, table, processed, days, days)
    return spark.table(table)


def merge_day_figures(spark: SparkSession, calls: DataFrame, summary_root: str) -> DataFrame:
    """Merge the days of ``calls`` not merged yet into a per-function duration summary.

    The summary is kept as versioned Parquet under ``summary_root``: each
    version holds the summary rows and the list of merged days.  New days'
    figures are aggregated per function and combined with the last version
    (counts and sums add, minimum and maximum combine, first and last days
    widen), so the table is never rescanned and a merged day never counts
    twice.  Returns the latest summary.
    """
    latest = _latest_version(spark, summary_root)
    if latest is None:
        merged_days = spark.createDataFrame([], "log_date DATE")
        summary = None
        version = 0
    else:
        version, path = latest
        merged_days = spark.read.parquet(f"{path}/days")
        summary = spark.read.parquet(f"{path}/summary")
    new_rows = calls.join(merged_days, "log_date", "left_anti")
    new_days = new_rows.select("log_date").distinct()
    if new_days.limit(1).count() == 0:
        return summary if summary is not None else _empty_summary(spark)
    fresh = new_rows.groupBy("function_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("function_duration").alias("completed"),
        F.sum("function_duration").cast("decimal(28,5)").alias("total_duration"),
        F.min("function_duration").alias("min_duration"),
        F.max("function_duration").alias("max_duration"),
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        F.count_distinct("log_date").alias("days"),
    )
    combined = fresh if summary is None else _combine(summary, fresh)
    out = f"{summary_root}/version={version + 1:08d}"
    combined.write.mode("overwrite").parquet(f"{out}/summary")
    merged_days.unionByName(new_days).distinct().write.mode("overwrite").parquet(f"{out}/days")
    return spark.read.parquet(f"{out}/summary")


def _empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "function_name STRING, calls BIGINT, completed BIGINT, total_duration DECIMAL(28,5), "
        "min_duration DECIMAL(18,5), max_duration DECIMAL(18,5), first_day DATE, last_day DATE, "
        "days BIGINT",
    )


def _combine(old: DataFrame, new: DataFrame) -> DataFrame:
    o, n = old.alias("o"), new.alias("n")
    both = o.join(n, F.col("o.function_name") == F.col("n.function_name"), "full")

    def add(c: str) -> F.Column:
        return F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))

    def add_sum(c: str) -> F.Column:
        return F.when(
            F.col(f"o.{c}").isNull() & F.col(f"n.{c}").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0)))

    return both.select(
        F.coalesce(F.col("o.function_name"), F.col("n.function_name")).alias("function_name"),
        add("calls").cast("bigint").alias("calls"),
        add("completed").cast("bigint").alias("completed"),
        add_sum("total_duration").cast("decimal(28,5)").alias("total_duration"),
        F.least(F.col("o.min_duration"), F.col("n.min_duration")).alias("min_duration"),
        F.greatest(F.col("o.max_duration"), F.col("n.max_duration")).alias("max_duration"),
        F.least(F.col("o.first_day"), F.col("n.first_day")).alias("first_day"),
        F.greatest(F.col("o.last_day"), F.col("n.last_day")).alias("last_day"),
        add("days").cast("bigint").alias("days"),
    )


def _latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        listing = spark.read.parquet(f"{root}/version=*/days").select(
            F.regexp_extract(F.col("_metadata.file_path"), r"version=([0-9]+)/", 1).alias("v")
        )
    except AnalysisException:
        return None
    found = listing.agg(F.max(F.col("v").cast("int"))).collect()[0][0]
    if found is None:
        return None
    return int(found), f"{root}/version={int(found):08d}"
