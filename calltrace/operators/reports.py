"""Reports over call rows: how long functions take, how calls spread, where loads differ.

Every report is an aggregate with map-side combining, or a window over
already-aggregated rows, so a hot function or vehicle never lands whole in one
task.  Exact percentiles keep one counter per distinct duration of a group;
durations have five decimals, so that state is bounded by the value range, not
by the row count.  The approximate variants keep fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltrace.functions import columns as C
from calltrace.operators import ordered as O

DUR = "function_duration"
SUM_TYPE = "decimal(28,5)"
DUR_TYPE = "decimal(18,5)"
CALL_KEYS = ["vehicle_id", "function_name", "start_time", DUR]


def _total(col: str = DUR) -> Column:
    return F.sum(col).cast(SUM_TYPE)


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count.cast("double"))


def percentile_table(
    calls: DataFrame, keys: list[str], qs: dict[str, float], col: str = DUR, chunk_seconds: int = 1
) -> DataFrame:
    """Exact discrete percentiles of ``col`` per group, one column per entry of ``qs``.

    The result for ``q`` is the smallest value whose cumulative share of the
    group's non-NULL values reaches ``q``, as ``percentile_disc`` defines it.
    Instead of one in-memory map of every distinct value per group, values are
    first counted per (group, value) with map-side combining, then a running
    count over the values in order -- spread over one-second chunks of the
    value, at most 100,000 distinct five-decimal values each -- finds the
    positions.  Every step sorts or aggregates with spilling, so a hot group
    only costs time, never memory.
    """
    done = calls.where(F.col(col).isNotNull())
    counts = done.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_us", (F.col(col) * F.lit(1_000_000)).cast("bigint"))
    cum = O.running_total(
        counts, keys, [F.col("_us")], "_n", "_cum", chunk_seconds=chunk_seconds, ts_col="_us"
    )
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    joined = cum.join(totals, on=keys, how="inner")
    aggs = []
    for name, q in qs.items():
        share = F.col("_cum").cast("double") / F.col("_total").cast("double")
        aggs.append(F.min(F.when(share >= F.lit(float(q)), F.col(col))).cast(DUR_TYPE).alias(name))
    return joined.groupBy(*keys).agg(*aggs)


def calls_between(calls: DataFrame, function: str, start: str, end: str) -> DataFrame:
    """Calls of one function (exact name) with ``start <= start_time < end``.

    The bounds are zone-free timestamp literals, so the predicates reach the
    Parquet scan and a table sorted by function and start time skips row groups.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return calls.where(
        (F.col("function_name") == F.lit(function))
        & (F.col("start_time") >= lo)
        & (F.col("start_time") < hi)
    )


def duration_stats(calls: DataFrame) -> DataFrame:
    """Per function: calls, completed, total, mean, min, max, p50 and p95."""
    completed = F.count(DUR)
    total = _total()
    figures = calls.groupBy("function_name").agg(
        F.count(F.lit(1)).alias("calls"),
        completed.alias("completed"),
        total.alias("total_duration"),
        _mean(total, completed).alias("mean_duration"),
        F.min(DUR).alias("min_duration"),
        F.max(DUR).alias("max_duration"),
    )
    pct = percentile_table(calls, ["function_name"], {"p50": 0.5, "p95": 0.95})
    return figures.join(pct, on="function_name", how="left")


def duration_histogram(calls: DataFrame, width: str = "0.5") -> DataFrame:
    """Completed calls per function and fixed-width bin ``[bin_lo, bin_hi)``."""
    w = F.lit(width).cast(DUR_TYPE)
    binned = calls.where(F.col(DUR).isNotNull()).withColumn(
        "bin", F.floor(F.col(DUR) / w).cast("bigint")
    )
    counted = binned.groupBy("function_name", "bin").agg(F.count(F.lit(1)).alias("calls"))
    lo = (F.col("bin").cast("decimal(20,0)") * w).cast(DUR_TYPE)
    return counted.select(
        "function_name",
        "bin",
        lo.alias("bin_lo"),
        (lo + w).cast(DUR_TYPE).alias("bin_hi"),
        "calls",
    )


def duration_over_time(calls: DataFrame, every: str = "1 hour") -> DataFrame:
    """Per function and period of start time: calls, completed, mean and max duration."""
    completed = F.count(DUR)
    period = F.window("start_time", every).start
    return (
        calls.where(F.col("start_time").isNotNull())
        .groupBy("function_name", period.alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            completed.alias("completed"),
            _mean(F.sum(DUR), completed).alias("mean_duration"),
            F.max(DUR).alias("max_duration"),
        )
    )


def share_of_total(counted: DataFrame, count_col: str, total: Column) -> Column:
    """``count_col`` divided by a scalar total, as a double."""
    return F.col(count_col).cast("double") / total.cast("double")


def function_distribution(calls: DataFrame) -> DataFrame:
    """Rows per function and their share of all rows."""
    total = calls.select(F.count(F.lit(1))).scalar()
    counted = calls.groupBy("function_name").agg(F.count(F.lit(1)).alias("calls"))
    return counted.withColumn("share", share_of_total(counted, "calls", total))


def vehicle_function_stats(calls: DataFrame) -> DataFrame:
    """Per vehicle and function: calls, completed, total, mean and max."""
    completed = F.count(DUR)
    total = _total()
    return calls.groupBy("vehicle_id", "function_name").agg(
        F.count(F.lit(1)).alias("calls"),
        completed.alias("completed"),
        total.alias("total_duration"),
        _mean(total, completed).alias("mean_duration"),
        F.max(DUR).alias("max_duration"),
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, spread: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered ``rank`` 1..k.

    Rows are first ranked inside ``spread`` hashed slices of the group, which
    keeps only k per slice, so a hot group is trimmed by many tasks before the
    final ranking sees at most ``k * spread`` of its rows.
    """
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(spread)))
    pre = Window.partitionBy(*group, "_slice").orderBy(*order)
    trimmed = salted.withColumn("_r", F.row_number().over(pre)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = trimmed.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.drop("_slice", "_r")


def slowest_calls(calls: DataFrame, k: int = 10) -> DataFrame:
    """The k longest completed calls of each function."""
    order = [
        F.col(DUR).desc(),
        F.col("start_time").asc(),
        F.col("vehicle_id").asc(),
        F.col("log_date").asc(),
    ]
    done = calls.where(F.col(DUR).isNotNull())
    ranked = top_k_per_group(done, ["function_name"], order, k)
    return ranked.select(
        "function_name",
        F.col("rank").cast("int").alias("rank"),
        "vehicle_id",
        "start_time",
        DUR,
        "log_date",
    )


def daily_duration_trend(calls: DataFrame) -> DataFrame:
    """Daily mean and p95 per function, with the change from the previous day."""
    done = calls.where(F.col(DUR).isNotNull())
    completed = F.count(F.lit(1))
    daily = done.groupBy("function_name", "log_date").agg(
        completed.alias("completed"),
        _mean(F.sum(DUR), completed).alias("mean_duration"),
    )
    pct = percentile_table(done, ["function_name", "log_date"], {"p95": 0.95})
    daily = daily.join(pct, on=["function_name", "log_date"], how="left")
    w = Window.partitionBy("function_name").orderBy("log_date")
    prev = F.lag("mean_duration").over(w)
    return daily.withColumn("prev_mean", prev).withColumn(
        "change",
        F.when(
            F.col("prev_mean").isNotNull() & (F.col("prev_mean") != 0),
            F.col("mean_duration") / F.col("prev_mean") - F.lit(1.0),
        ),
    )


def open_call_rate(calls: DataFrame) -> DataFrame:
    """Per day and function: calls, calls without an end, and their share."""
    return (
        calls.groupBy("log_date", "function_name")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col(DUR).isNull()).alias("open_calls"),
        )
        .withColumn("open_share", F.col("open_calls").cast("double") / F.col("calls").cast("double"))
    )


def distinct_vehicles_per_function(calls: DataFrame) -> DataFrame:
    """Exact distinct vehicles and calls per day and function."""
    return calls.groupBy("log_date", "function_name").agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("calls")
    )


def approx_duration_percentiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of completed durations per function.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is at most 1/10000 of the group.
    """
    done = calls.where(F.col(DUR).isNotNull())
    qs = F.percentile_approx(DUR, [0.5, 0.95, 0.99], accuracy)
    agg = done.groupBy("function_name").agg(F.count(F.lit(1)).alias("calls"), qs.alias("_q"))
    return agg.select(
        "function_name",
        "calls",
        F.col("_q")[0].cast(DUR_TYPE).alias("p50"),
        F.col("_q")[1].cast(DUR_TYPE).alias("p95"),
        F.col("_q")[2].cast(DUR_TYPE).alias("p99"),
    )


def approx_distinct_vehicles(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per function and day, with exact calls."""
    return calls.groupBy("function_name", "log_date").agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"),
        F.count(F.lit(1)).alias("calls"),
    )


def vehicle_day_summary(calls: DataFrame) -> DataFrame:
    """Per vehicle and day: calls, completed, total seconds and distinct functions."""
    return calls.groupBy("vehicle_id", "log_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(DUR).alias("completed"),
        F.coalesce(_total(), F.lit(0).cast(SUM_TYPE)).alias("total_seconds"),
        F.count_distinct("function_name").alias("functions"),
    )


def function_day_rollup(calls: DataFrame) -> DataFrame:
    """Calls and total seconds by function and day, with both subtotals and the grand total.

    ``level`` is the grouping id: 0 detail, 1 per function, 2 per day, 3 total.
    """
    return calls.cube("function_name", "log_date").agg(
        F.grouping_id("function_name", "log_date").cast("int").alias("level"),
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(_total(), F.lit(0).cast(SUM_TYPE)).alias("total_seconds"),
    )


def top_functions_by_time(calls: DataFrame, k: int = 10) -> DataFrame:
    """The k functions with the most completed call time on each day."""
    per_day = (
        calls.where(F.col(DUR).isNotNull())
        .groupBy("log_date", "function_name")
        .agg(_total().alias("total_seconds"), F.count(F.lit(1)).alias("calls"))
    )
    w = Window.partitionBy("log_date").orderBy(F.col("total_seconds").desc(), F.col("function_name"))
    ranked = per_day.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("log_date", "rank", "function_name", "total_seconds", "calls")


def duration_outliers(calls: DataFrame, q: float = 0.99, min_calls: int = 100) -> DataFrame:
    """Completed calls longer than their function's exact ``q`` percentile.

    The per-function threshold table has one row per function, and the join
    back to the calls is planned by Spark (broadcast when AQE measures it small).
    """
    done = calls.where(F.col(DUR).isNotNull())
    sizes = done.groupBy("function_name").agg(F.count(F.lit(1)).alias("_n"))
    limits = (
        percentile_table(done, ["function_name"], {"p99": q})
        .join(sizes.where(F.col("_n") >= min_calls), on="function_name", how="inner")
        .drop("_n")
    )
    joined = done.join(limits, on="function_name", how="inner")
    return joined.where(F.col(DUR) > F.col("p99")).select(
        "vehicle_id", "function_name", "start_time", DUR, "log_date", "p99"
    )


def duplicate_rows(calls: DataFrame) -> DataFrame:
    """Call rows present more than once (all five columns equal, NULL equal to NULL)."""
    cols = ["vehicle_id", "function_name", "start_time", DUR, "log_date"]
    return (
        calls.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def peak_concurrency(calls: DataFrame, chunk_seconds: int = O.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Largest number of a vehicle's calls open at one instant, per vehicle and day.

    Calls are de-duplicated, then each becomes +1 at its start and -1 at its
    end (start + duration); ends sort before starts at the same instant, so
    calls are half open and zero-length calls never count.  The running count
    is a chunked running total, and the peak and its earliest instant come
    from an aggregate.
    """
    done = calls.where(F.col(DUR).isNotNull()).distinct()
    start_us = C.timestamp_to_micros("start_time")
    dur_us = (F.col(DUR) * F.lit(1_000_000)).cast("bigint")
    ev = done.select(
        "vehicle_id",
        "log_date",
        F.explode(
            F.array(
                F.struct(start_us.alias("ts_us"), F.lit(1).alias("step")),
                F.struct((start_us + dur_us).alias("ts_us"), F.lit(-1).alias("step")),
            )
        ).alias("e"),
    ).select("vehicle_id", "log_date", "e.ts_us", "e.step")
    order = [F.col("ts_us"), F.col("step")]
    counted = O.running_total(
        ev, ["vehicle_id", "log_date"], order, "step", "open_now", chunk_seconds
    )
    best = counted.groupBy("vehicle_id", "log_date").agg(
        F.max(F.struct(F.col("open_now"), (-F.col("ts_us")).alias("neg_ts"))).alias("_b")
    )
    peak = F.greatest(F.col("_b.open_now"), F.lit(0)).cast("bigint")
    return best.select(
        "vehicle_id",
        "log_date",
        peak.alias("peak"),
        F.when(peak > 0, C.micros_to_timestamp(-F.col("_b.neg_ts"))).alias("at_time"),
    )


def idle_gaps(calls: DataFrame, chunk_seconds: int = O.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Gap from the end of each call to the next start of the same vehicle, function and day."""
    rows = calls.distinct().withColumn("ts_us", C.timestamp_to_micros("start_time"))
    keys = ["vehicle_id", "function_name", "log_date"]
    with_next = _next_start(rows, keys, chunk_seconds)
    # Exact to the microsecond first, then one rounding to five decimals.
    between = (F.col("next_us") - F.col("ts_us")).cast("decimal(20,0)") * F.lit(0.000001).cast(
        "decimal(7,6)"
    )
    gap = (between - F.col(DUR)).cast(DUR_TYPE)
    return with_next.where(F.col("next_us").isNotNull()).select(
        *keys,
        "start_time",
        C.micros_to_timestamp("next_us").alias("next_start"),
        gap.alias("gap_seconds"),
    )


def _next_start(rows: DataFrame, keys: list[str], chunk_seconds: int) -> DataFrame:
    # Order by start, then duration with NULL last: encode NULL as a flag first.
    keyed = rows.withColumn("_null_dur", F.col(DUR).isNull().cast("int"))
    return O.neighbour_values(
        keyed,
        keys,
        order=["ts_us", "_null_dur", DUR],
        value="ts_us",
        next_out="next_us",
        chunk_seconds=chunk_seconds,
    )


def day_totals(calls: DataFrame, prefix: str) -> DataFrame:
    """Rows and duration sum per day, named ``<prefix>_rows`` / ``<prefix>_sum``."""
    return calls.groupBy("log_date").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"), _total().alias(f"{prefix}_sum")
    )


def load_quality_check(processed: DataFrame, table: DataFrame) -> DataFrame:
    """Per day: did the processed calls reach the table completely and once?"""
    p = day_totals(processed, "processed")
    t = day_totals(table, "table")
    both = p.join(t, on="log_date", how="full")
    pr = F.coalesce(F.col("processed_rows"), F.lit(0))
    tr = F.coalesce(F.col("table_rows"), F.lit(0))
    ps, ts = F.col("processed_sum"), F.col("table_sum")
    verdict = (
        F.when(pr == 0, F.lit("not_processed"))
        .when(tr == 0, F.lit("missing"))
        .when((pr == tr) & ps.eqNullSafe(ts), F.lit("ok"))
        .when((tr == pr * 2) & ts.eqNullSafe(ps * 2), F.lit("doubled"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "log_date",
        pr.cast("bigint").alias("processed_rows"),
        tr.cast("bigint").alias("table_rows"),
        ps.alias("processed_sum"),
        ts.alias("table_sum"),
        verdict.alias("verdict"),
    )


def reconcile_by_function(processed: DataFrame, table: DataFrame) -> DataFrame:
    """Per day and function: counts and totals on both sides, and where they differ."""

    def side(df: DataFrame, p: str) -> DataFrame:
        return df.groupBy("log_date", "function_name").agg(
            F.count(F.lit(1)).alias(f"{p}_calls"), _total().alias(f"{p}_total")
        )

    both = side(processed, "p").join(side(table, "t"), ["log_date", "function_name"], "full")
    pc = F.coalesce(F.col("p_calls"), F.lit(0)).cast("bigint")
    tc = F.coalesce(F.col("t_calls"), F.lit(0)).cast("bigint")
    status = (
        F.when((pc == tc) & F.col("p_total").eqNullSafe(F.col("t_total")), F.lit("match"))
        .when(tc == 0, F.lit("missing"))
        .when(pc == 0, F.lit("extra"))
        .otherwise(F.lit("differs"))
    )
    return both.select(
        "log_date",
        "function_name",
        pc.alias("p_calls"),
        tc.alias("t_calls"),
        "p_total",
        "t_total",
        status.alias("status"),
    )


CALL_KEY = ["vehicle_id", "function_name", "start_time", DUR]


def reconcile_calls(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per day, compare two sets of calls as multisets (NULL equal to NULL, repeats count).

    Each side is first counted per distinct call, so the full join meets one
    row per distinct call and day rather than every repeat.  Returns
    ``export_rows`` (left), ``processed_rows`` (right), ``matched``,
    ``only_export``, ``only_processed`` and ``in_sync`` per day.
    """
    keys = ["log_date", *CALL_KEY]
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ln")).alias("l")
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rn")).alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    both = lc.join(rc, cond, "full")
    ln = F.coalesce(F.col("_ln"), F.lit(0))
    rn = F.coalesce(F.col("_rn"), F.lit(0))
    per = both.select(
        F.coalesce(F.col("l.log_date"), F.col("r.log_date")).alias("log_date"),
        ln.alias("ln"),
        rn.alias("rn"),
        F.greatest(ln - rn, F.lit(0)).alias("only_l"),
        F.greatest(rn - ln, F.lit(0)).alias("only_r"),
    )
    day = per.groupBy("log_date").agg(
        F.sum("ln").cast("bigint").alias("export_rows"),
        F.sum("rn").cast("bigint").alias("processed_rows"),
        F.sum("only_l").cast("bigint").alias("only_export"),
        F.sum("only_r").cast("bigint").alias("only_processed"),
    )
    return day.select(
        "log_date",
        "export_rows",
        "processed_rows",
        (F.col("export_rows") - F.col("only_export")).alias("matched"),
        "only_export",
        "only_processed",
        ((F.col("only_export") == 0) & (F.col("only_processed") == 0)).alias("in_sync"),
    )


def duration_shift(calls: DataFrame, split: str, chunk_seconds: int = 1) -> DataFrame:
    """How far each function's durations moved between the days before ``split`` and the others.

    ``shift`` is the greatest difference between the shares of old and new calls
    that take at most some duration: 0 for equal distributions, 1 if they don't
    overlap.  Calls are first counted per function and duration.  Both running
    counts are then taken over these rows in order, chunk by chunk, so a hot
    function costs time but no memory.  Calls without an end don't count; the
    values of a period without calls are NULL.
    """
    old = F.col("log_date") < F.lit(split).cast("date")
    counts = calls.where(F.col(DUR).isNotNull()).groupBy("function_name", DUR).agg(
        F.count_if(old).alias("old"), F.count_if(~old).alias("new")
    )
    counts = counts.withColumn("_us", (F.col(DUR) * F.lit(1_000_000)).cast("bigint"))
    staged = O.spread(counts, ["function_name"], chunk_seconds, "_us")
    before = O.carry_rows(staged, ["function_name"], totals={"old_before": "old", "new_before": "new"})
    here = Window.partitionBy(O.GROUP).orderBy("_us")
    totals = counts.groupBy("function_name").agg(F.sum("old").alias("old_calls"), F.sum("new").alias("new_calls"))
    running = staged.join(before, O.GROUP).join(totals, "function_name").select(
        "function_name", DUR, "old_calls", "new_calls", *[(F.col(f"{c}_before") + F.sum(c).over(here)).alias(c) for c in ("old", "new")]
    )

    def median(period: str) -> Column:
        return F.min(F.when((F.col(f"{period}_calls") > 0) & (2 * F.col(period) >= F.col(f"{period}_calls")), F.col(DUR)))

    apart = F.try_divide("old", "old_calls") - F.try_divide("new", "new_calls")
    return running.groupBy("function_name", "old_calls", "new_calls").agg(
        median("old").alias("old_p50"), median("new").alias("new_p50"), F.max(F.abs(apart)).alias("shift")
    )


def late_upload_impact(first: DataFrame, final: DataFrame, late: DataFrame) -> DataFrame:
    """How the calls of a day changed between its first run and the run over all its files.

    ``late`` has the columns log_date and late_files, one row per day to report.
    Calls are compared as multisets, with NULL equal to NULL: one that a late
    end closes is removed and added.
    """
    keys = [*CALL_KEYS, "log_date"]
    both = first.select(*keys, F.lit(1).alias("before"), F.lit(0).alias("after"))
    both = both.unionByName(final.select(*keys, F.lit(0).alias("before"), F.lit(1).alias("after")))
    counts = both.groupBy(*keys).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    unfinished = F.col(DUR).isNull()
    days = counts.groupBy("log_date").agg(
        F.sum("before").alias("first_calls"),
        F.sum("after").alias("final_calls"),
        F.sum(F.when(unfinished, F.col("before")).otherwise(0)).alias("first_open"),
        F.sum(F.when(unfinished, F.col("after")).otherwise(0)).alias("final_open"),
        F.sum(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("removed"),
    )
    return late.join(days, "log_date", "left").na.fill(0)
