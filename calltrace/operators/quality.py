"""Checks on raw log lines: rejects, late files, duplicates, name variants, hot keys.

All are aggregates with map-side combining; totals that a share needs come
from a scalar subquery, which Spark runs once and passes as a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltrace.functions import columns as C

LINE_COLUMNS = ["log_day", "file_name", "line_no", "vehicle_id", "function", "event", "timestamp"]
RUN_LINES = 10_000  # lines of a file that one task compares; a long file is spread over several


def reject_summary(events: DataFrame) -> DataFrame:
    """Rejected lines and distinct files per day and reason."""
    return (
        events.where(F.col("reject_reason").isNotNull())
        .groupBy("log_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))
    )


def raw_day_inventory(events: DataFrame) -> DataFrame:
    """Per collection day: files, lines, valid lines and the time span of valid lines."""
    valid = F.col("reject_reason").isNull()
    valid_ts = F.when(valid, F.col("ts_us"))
    agg = events.groupBy("log_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.min(valid_ts).alias("_first"),
        F.max(valid_ts).alias("_last"),
    )
    return agg.select(
        "log_date",
        "files",
        "lines",
        "valid_lines",
        C.micros_to_timestamp("_first").alias("first_time"),
        C.micros_to_timestamp("_last").alias("last_time"),
    )


def late_lines(events: DataFrame) -> DataFrame:
    """Valid lines filed under a day other than the UTC date of their time."""
    valid = events.where(F.col("reject_reason").isNull())
    dated = valid.withColumn("event_date", C.micros_to_date("ts_us"))
    return (
        dated.where(F.col("event_date") != F.col("log_date"))
        .groupBy("log_date", "event_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Raw lines whose text occurs more than once within a day (NULL equal to NULL)."""
    keys = ["log_day", "vehicle_id", "function", "event", "timestamp"]
    # Most lines occur once.  Their hashes, which take far less room, tell which lines are worth comparing.
    hashed = lines.withColumn("_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1").select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
        .where(F.col("copies") > 1)
    )


def drop_redelivered(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), with how many copies were delivered.

    A file delivered twice repeats its rows exactly, so any copy stands for all;
    lines a logger wrote twice have different line numbers and both stay.
    """
    others = [c for c in LINE_COLUMNS if c not in ("file_name", "line_no")]
    # Runs of lines stay together, as neighbours are much alike and compress well.
    runs = lines.withColumn("_run", F.floor(F.col("line_no") / RUN_LINES)).repartition("file_name", "_run")
    agg = runs.groupBy("file_name", "_run", "line_no").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in others],
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(*LINE_COLUMNS, "copies")


def normal_function_name(name: Column | str) -> Column:
    """Surrounding white space removed and Unicode lower case applied."""
    col = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def function_name_variants(events: DataFrame) -> DataFrame:
    """Function names that differ only in case or surrounding white space."""
    named = events.where(F.col("function_name").isNotNull())
    per_name = named.groupBy("function_name").agg(F.count(F.lit(1)).alias("lines"))
    per_name = per_name.withColumn("normal_name", normal_function_name("function_name"))
    w = Window.partitionBy("normal_name")
    shared = per_name.withColumn("_names", F.count(F.lit(1)).over(w)).where(F.col("_names") > 1)
    return shared.select("normal_name", "function_name", "lines")


def normal_vehicle_id(vid: Column | str) -> Column:
    """Lower case, with leading zeros dropped from a leading run of digits ('007' -> '7')."""
    col = F.col(vid) if isinstance(vid, str) else vid
    return F.regexp_replace(F.lower(col), r"^0+(?=[0-9])", "")


def vehicle_id_collisions(lines: DataFrame) -> DataFrame:
    """Vehicle ids that a case-folding or numeric read would merge."""
    ids = lines.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    ids = ids.withColumn("norm", normal_vehicle_id("vehicle_id"))
    w = Window.partitionBy("norm")
    return (
        ids.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") > 1)
        .select("vehicle_id", "norm", "variants")
    )


def hot_vehicles(lines: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Vehicles holding at least ``threshold`` of all raw lines: the skewed keys."""
    total = lines.select(F.count(F.lit(1))).scalar()
    per = lines.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("log_day").alias("days")
    )
    shared = per.withColumn("share", F.col("lines").cast("double") / total.cast("double"))
    return shared.where(F.col("share") >= F.lit(threshold)).select(
        "vehicle_id", "lines", "share", "days"
    )


def approx_hot_functions(
    lines: DataFrame, min_share: float = 0.01, slack: float = 0.0005, tracked: int = 20_000
) -> DataFrame:
    """Function names holding at least ``min_share`` of lines, from one frequent-items sketch.

    ``approx_top_k`` keeps a fixed-size frequent-items sketch per task and
    merges them, so memory does not grow with the data.  Names are reported
    when their estimate reaches ``min_share - slack`` of all counted lines.
    """
    named = lines.where(F.col("function").isNotNull())
    k = int(1 / (min_share - slack)) + 1
    sketch = named.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`function`, {k}, {tracked})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.where(
        F.col("t.count") >= F.col("n") * F.lit(min_share - slack)
    ).select(
        F.col("t.item").alias("function"),
        F.least(F.col("t.count"), F.col("n")).cast("bigint").alias("approx_lines"),
    )
