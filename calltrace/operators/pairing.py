"""Pairing of start and end events into calls.

Within a group (by default one day, vehicle and function) events are taken in
time order.  A start raises the running balance and an end lowers it; the
*level* of a row is its balance, plus one for an end, so that a start and the
end that closes it share a level.  The partner of a start is the next row of
its group at the same level, which gives last-in-first-out pairing (recursion
and overlapping calls nest).  An end without an open start has no earlier row
at its level and is dropped; a start without an end keeps a NULL duration.

Everything is a window or an aggregate, so Catalyst plans it and no group's
events are ever collected.  Big groups are cut into time chunks
(:mod:`calltrace.operators.ordered`): the running balance is carried across
chunks by small carry rows, and a start whose partner lies in a later chunk is
resolved through a table of the first row at each (chunk, level), joined on
a key the rows are already partitioned by.  With a ``chunk_seconds``, all groups
are cut, into chunks of that width.  Without one, the events are counted at once,
when an operator is called; the pairing itself runs when its result is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltrace.functions import columns as C
from calltrace.operators import ordered as O

# Pairing groups: one collection day of one vehicle and one function.
DAY_KEY = ("log_date", "vehicle_id", "function_name")
# Pairing across day folders: one vehicle and one function over all days.
VEHICLE_FUNCTION_KEY = ("vehicle_id", "function_name")
# Tie-breakers after the time: source order of the line.
FILE_ORDER = ("file_name", "line_no")

CALL_COLUMNS = ["vehicle_id", "function_name", "start_time", "function_duration", "log_date"]


def event_order(ties: Sequence[str] = FILE_ORDER) -> list[Column]:
    """Time first (NULL times first), then the tie-breakers."""
    return [F.col("ts_us").asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in ties]]


def with_delta(events: DataFrame) -> DataFrame:
    """Add ``delta``: +1 for an exact 'start', -1 for any other event."""
    return events.withColumn("delta", C.event_delta("event"))


def _groups(events: DataFrame, keys: Sequence[str], chunk_seconds: int | None) -> O.Groups | None:
    return O.measure(events, keys) if chunk_seconds is None else None


def _balance(
    events: DataFrame, keys: Sequence[str], ties: Sequence[str], chunk_seconds: int | None, groups: O.Groups | None
) -> DataFrame:
    width = chunk_seconds or O.DEFAULT_CHUNK_SECONDS
    return O.running_total(with_delta(events), keys, event_order(ties), "delta", "balance", width, groups=groups)


def with_balance(
    events: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    ties: Sequence[str] = FILE_ORDER,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Add ``delta`` and ``balance``, the running sum of delta in time order."""
    return _balance(events, keys, ties, chunk_seconds, _groups(events, keys, chunk_seconds))


def with_level(balanced: DataFrame) -> DataFrame:
    """Add ``level``: the balance, plus one on an exact 'end'."""
    bump = F.when(C.is_end("event"), F.lit(1)).otherwise(F.lit(0))
    return balanced.withColumn("level", (F.col("balance") + bump).cast("bigint"))


def with_next_time(
    levelled: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    ties: Sequence[str] = FILE_ORDER,
    groups: O.Groups | None = None,
) -> DataFrame:
    """Add ``next_ts_us`` (time of the next row at the same level) and ``has_prev``.

    ``has_prev`` tells whether an earlier row of the group shares the level; for
    an end it is false exactly when the end closes no start.  Input must come
    from :func:`with_balance`, which leaves the rows partitioned per chunk; ``groups``
    tells which of them were cut, if not all were.
    """
    order = event_order(ties)
    w = Window.partitionBy(O.GROUP, "level").orderBy(*order)
    local = levelled.withColumn("_next", F.lead(F.struct("ts_us")).over(w)).withColumn(
        "_has_prev", F.lag(F.lit(True)).over(w).isNotNull()
    )
    if groups and not groups.big:
        next_ts = F.col("_next.ts_us")
        return local.withColumn("next_ts_us", next_ts).withColumnRenamed("_has_prev", "has_prev").drop("_next")
    # For each chunk and level: the first row there, and what the chunks around hold.
    firsts = O.in_big_groups(local.where(~F.col("_has_prev")).select(O.GROUP, "level", "ts_us"), keys, groups)
    across = Window.partitionBy(*[F.col(O.GROUP)[k] for k in keys], "level").orderBy(
        F.col(O.GROUP)[O.CHUNK]
    )
    fix = firsts.select(
        O.GROUP,
        "level",
        F.lead(F.struct("ts_us")).over(across).alias("_next_first"),
        F.lag(F.lit(True)).over(across).isNotNull().alias("_earlier"),
    )
    # One fix row per (chunk, level); the rows are already partitioned by the
    # chunk, so only the fix rows move for this join.
    joined = local.join(fix, on=[O.GROUP, "level"], how="left")
    next_ts = F.when(F.col("_next").isNotNull(), F.col("_next.ts_us")).otherwise(
        F.col("_next_first.ts_us")
    )
    has_prev = F.col("_has_prev") | F.coalesce(F.col("_earlier"), F.lit(False))
    return (
        joined.withColumn("next_ts_us", next_ts)
        .withColumn("has_prev", has_prev)
        .drop("_next", "_has_prev", "_next_first", "_earlier")
    )


def level_events(
    events: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    ties: Sequence[str] = FILE_ORDER,
    chunk_seconds: int | None = None,
    groups: O.Groups | None = None,
) -> DataFrame:
    """Events with ``delta``, ``balance``, ``level``, ``next_ts_us`` and ``has_prev``.

    Rows keep their other columns; helper columns ``_grp`` and ``_chunk`` stay
    for callers that continue per chunk.  Events are not counted again if their
    ``groups`` are given.
    """
    groups = groups or _groups(events, keys, chunk_seconds)
    balanced = _balance(events, keys, ties, chunk_seconds, groups)
    levelled = with_next_time(with_level(balanced), keys, ties, groups)
    # Take the keys back out of the group struct: both uses of the shuffled rows
    # then read the same columns, so Spark shuffles them once and reuses it.
    return levelled.select(
        *[F.col(O.GROUP)[c].alias(c) if c in keys else F.col(c) for c in levelled.columns]
    )


def start_rows(levelled: DataFrame) -> DataFrame:
    """The levelled rows that are exact starts; levels were computed before this filter."""
    return levelled.where(C.is_start("event"))


def project_calls(starts: DataFrame, max_seconds: int | None = None) -> DataFrame:
    """Levelled start rows -> the call columns, in the table's order.

    With ``max_seconds``, a pair longer than that is not a call: the start keeps
    a NULL duration (its end was still consumed by the pairing).
    """
    duration = C.call_duration("ts_us", "next_ts_us")
    if max_seconds is not None:
        too_long = (F.col("next_ts_us") - F.col("ts_us")) > F.lit(int(max_seconds) * 1_000_000)
        duration = F.when(~too_long, duration)
    return starts.select(
        "vehicle_id",
        "function_name",
        C.micros_to_timestamp("ts_us").alias("start_time"),
        duration.alias("function_duration"),
        "log_date",
    )


def pair_calls(
    events: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    ties: Sequence[str] = FILE_ORDER,
    max_seconds: int | None = None,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Events -> one row per start with its duration (NULL without an end)."""
    levelled = level_events(events, keys, ties, chunk_seconds)
    return project_calls(start_rows(levelled), max_seconds)


def orphan_end_rows(levelled: DataFrame) -> DataFrame:
    """Levelled exact ends that close no start (no earlier row at their level)."""
    return levelled.where(C.is_end("event") & ~F.col("has_prev"))


def with_depth(
    events: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    ties: Sequence[str] = FILE_ORDER,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Add ``depth`` to valid events: open starts of the group right after the row, as a true stack.

    An end that closes no start takes the balance to a new low below zero.  So
    the balance above the lowest one so far is the stack's size.
    """
    groups = _groups(events, keys, chunk_seconds)
    balanced = _balance(events, keys, ties, chunk_seconds, groups)
    lows = O.in_big_groups(balanced.select(O.GROUP, "balance"), keys, groups).groupBy(O.GROUP).agg(F.min("balance").alias("_low"))
    earlier = Window.partitionBy(*[F.col(O.GROUP)[k] for k in keys]).orderBy(F.col(O.GROUP)[O.CHUNK])
    carried = F.min("_low").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    joined = balanced.join(lows.select(O.GROUP, carried.alias("_earlier_low")), O.GROUP, "left")
    so_far = Window.partitionBy(O.GROUP).orderBy(*event_order(ties)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low = F.least(F.lit(0), F.min("balance").over(so_far), "_earlier_low")
    deep = joined.withColumn("depth", (F.col("balance") - low).cast("int")).drop("_earlier_low")
    return deep.select(*[F.col(O.GROUP)[c].alias(c) if c in keys else F.col(c) for c in deep.columns])


def with_sequence(
    events: DataFrame,
    keys: Sequence[str] = ("log_date", "vehicle_id"),
    ties: Sequence[str] = FILE_ORDER,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Add ``row_num``: 1, 2, 3... per group in time order, without gaps."""
    df = events.withColumn("_one", F.lit(1))
    width, groups = chunk_seconds or O.DEFAULT_CHUNK_SECONDS, _groups(events, keys, chunk_seconds)
    numbered = O.running_total(df, keys, event_order(ties), "_one", "row_num", width, groups=groups)
    return numbered.withColumn("row_num", F.col("row_num").cast("int")).drop("_one")
