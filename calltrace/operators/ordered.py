"""Ordered, per-group computations that stay balanced when one group is huge.

A running total over a group ordered by time is naturally one window, but then
every row of the group lands in one task.  One vehicle can log a third of all
lines, so each group is cut into time chunks instead: the window runs per
(group, chunk), and what a chunk needs from the chunks before it (the total so
far, the previous row's value) arrives as one small carry row per chunk.  The
carry rows come from an aggregate with map-side combining, so they cost a
fraction of the input, and the result equals the plain per-group window.

Most groups are small, and cutting them would make almost as many carry rows as
there are rows.  Callers can therefore have only big groups cut, which
:func:`measure` finds by counting the rows of all groups first.  The count also
tells how many tasks the rows need, so that a task's memory stays the same
however long the logs are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunk width of ordered work: one hour of event time.
DEFAULT_CHUNK_SECONDS = 3600

# Rows that a group can hold before it is cut into chunks, where only big groups are cut.
BIG_GROUP_ROWS = 1_000_000
# Groups are counted by hash, so that the counts stay few however many groups there are.
COUNTERS = 65_536
# Rows that a task gets on average; with a big group, it can have BIG_GROUP_ROWS more.
TASK_ROWS = 500_000

# Chunk of rows whose time is NULL; they sort before every real chunk.
NULL_CHUNK = -(2**62)

CHUNK = "_chunk"
GROUP = "_grp"
COUNTER = "_counter"


class Groups(NamedTuple):
    """What a count of the rows of all groups has found."""

    big: list[int]  # counters of the groups that are cut into chunks
    tasks: int  # over which the rows are spread


def chunk_of(ts_us: Column | str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Time chunk of an epoch-microsecond column; NULL times share the first chunk."""
    ts = F.col(ts_us) if isinstance(ts_us, str) else ts_us
    width = F.lit(int(chunk_seconds) * 1_000_000).cast("bigint")
    return F.coalesce(F.floor(ts / width).cast("bigint"), F.lit(NULL_CHUNK).cast("bigint"))


def with_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the (keys, chunk) struct used as the single shuffle and join key.

    A struct compares NULL fields as equal, so rows with NULL keys form their
    own group, as a window partition would.
    """
    return df.withColumn(GROUP, F.struct(*[F.col(k) for k in keys], F.col(CHUNK)))


def _with_counter(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return df.withColumn(COUNTER, F.pmod(F.xxhash64(*keys), F.lit(COUNTERS)).cast("int"))


def measure(df: DataFrame, keys: Sequence[str]) -> Groups:
    """Count the rows of all groups.

    Counters with more than BIG_GROUP_ROWS rows are cut; every bigger group is
    under one of them.
    """
    counts = _with_counter(df, [F.col(k) for k in keys]).groupBy(COUNTER).agg(F.count(F.lit(1)).alias("_rows"))
    big = F.collect_list(F.when(F.col("_rows") > BIG_GROUP_ROWS, F.col(COUNTER)))
    found = counts.agg(F.sum("_rows").alias("rows"), big.alias("big")).first()
    return Groups(sorted(found["big"]), -(-(found["rows"] or 0) // TASK_ROWS))


def many(df: DataFrame, groups: Groups) -> bool:
    """Whether the counted rows need more tasks than Spark runs at once."""
    return groups.tasks > df.sparkSession.sparkContext.defaultParallelism


def in_big_groups(df: DataFrame, keys: Sequence[str], groups: Groups | None) -> DataFrame:
    """Rows with ``_grp`` whose group was cut into chunks: all of them without ``groups``."""
    if groups is None:
        return df
    return _with_counter(df, [F.col(GROUP)[k] for k in keys]).where(F.col(COUNTER).isin(groups.big)).drop(COUNTER)


def _chunk_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*[F.col(GROUP)[k] for k in keys]).orderBy(F.col(GROUP)[CHUNK])


def carry_rows(
    df: DataFrame,
    keys: Sequence[str],
    totals: dict[str, str] | None = None,
    last_of: dict[str, tuple[str, list[str]]] | None = None,
    first_of: dict[str, tuple[str, list[str]]] | None = None,
) -> DataFrame:
    """One carry row per (keys, chunk), holding what earlier or later chunks pass on.

    * ``totals``: {column: value} -- the sum of ``value`` over all earlier chunks.
    * ``last_of``: {column: (value, order)} -- ``value`` of the last row (by
      ``order``) of the nearest earlier chunk.
    * ``first_of``: {column: (value, order)} -- ``value`` of the first row of
      the nearest later chunk.
    """
    totals = totals or {}
    last_of = last_of or {}
    first_of = first_of or {}
    aggs = []
    for out, value in totals.items():
        aggs.append(F.sum(value).alias(f"_sum_{out}"))
    for out, (value, order) in last_of.items():
        aggs.append(F.max_by(F.col(value), F.struct(*order)).alias(f"_last_{out}"))
    for out, (value, order) in first_of.items():
        aggs.append(F.min_by(F.col(value), F.struct(*order)).alias(f"_first_{out}"))
    per_chunk = df.groupBy(GROUP).agg(*aggs)
    w = _chunk_window(keys)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(GROUP)]
    for out in totals:
        cols.append(F.coalesce(F.sum(f"_sum_{out}").over(before), F.lit(0)).cast("bigint").alias(out))
    for out in last_of:
        cols.append(F.lag(f"_last_{out}").over(w).alias(out))
    for out in first_of:
        cols.append(F.lead(f"_first_{out}").over(w).alias(out))
    return per_chunk.select(*cols)


def spread(
    df: DataFrame,
    keys: Sequence[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    ts_col: str = "ts_us",
    groups: Groups | None = None,
) -> DataFrame:
    """Rows with ``_chunk`` and ``_grp``, the (keys, chunk) struct the work is spread by.

    The rows are shuffled once, by ``_grp``, for the window inside each chunk.
    The carry rows come from an aggregate that combines map-side first, so its
    shuffle holds one row per chunk and task, not the rows themselves.  With
    ``groups``, from :func:`measure`, only its big ones are cut: the chunk of the
    others is NULL.
    """
    chunk = chunk_of(ts_col, chunk_seconds)
    if groups is None:
        return with_group(df.withColumn(CHUNK, chunk), keys)
    counted = _with_counter(df, [F.col(k) for k in keys])
    staged = with_group(counted.withColumn(CHUNK, F.when(F.col(COUNTER).isin(groups.big), chunk)).drop(COUNTER), keys)
    # Spark spreads few rows well by itself; many would fill tasks that are too large.
    return staged.repartition(groups.tasks, GROUP) if many(df, groups) else staged


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    ts_col: str = "ts_us",
    groups: Groups | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group through the current row.

    Equal to ``sum(value) OVER (PARTITION BY keys ORDER BY order ROWS BETWEEN
    UNBOUNDED PRECEDING AND CURRENT ROW)`` whenever ``order`` starts with
    ``ts_col``, but a hot group is spread over its time chunks: each chunk
    sums its own rows and adds the total of the chunks before it.  With
    ``groups``, only its big ones are cut.
    """
    staged = spread(df.drop(GROUP, CHUNK), keys, chunk_seconds, ts_col, groups)
    w = (
        Window.partitionBy(GROUP)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = F.sum(F.col(value).cast("bigint")).over(w)
    if groups and not groups.big:
        return staged.withColumn(out, inside)
    carry = carry_rows(in_big_groups(staged, keys, groups), keys, totals={"_before": value})
    joined = staged.join(carry, on=GROUP, how="left")
    return joined.withColumn(out, F.coalesce("_before", F.lit(0)) + inside).drop("_before")


def neighbour_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    prev_out: str | None = None,
    next_out: str | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    ts_col: str = "ts_us",
) -> DataFrame:
    """Add ``lag`` / ``lead`` of ``value`` within the group, in ``order``.

    Inside a chunk a plain ``lag``/``lead`` answers; the first row of a chunk
    takes the last value of the nearest earlier chunk, and the last row the
    first value of the nearest later chunk, from the chunk's carry row.  The
    result keeps ``_grp`` and ``_chunk`` for callers that continue per chunk.
    """
    staged = spread(df.drop(GROUP, CHUNK), keys, chunk_seconds, ts_col)
    order_cols = [F.col(c) for c in order]
    last_of = {"_carry_prev": (value, list(order))} if prev_out else None
    first_of = {"_carry_next": (value, list(order))} if next_out else None
    carry = carry_rows(staged, keys, last_of=last_of, first_of=first_of)
    joined = staged.join(carry, on=GROUP, how="left")
    w = Window.partitionBy(GROUP).orderBy(*order_cols)
    result = joined
    if prev_out:
        first_in_chunk = F.lag(F.lit(1)).over(w).isNull()
        result = result.withColumn(
            prev_out, F.when(first_in_chunk, F.col("_carry_prev")).otherwise(F.lag(value).over(w))
        )
    if next_out:
        last_in_chunk = F.lead(F.lit(1)).over(w).isNull()
        result = result.withColumn(
            next_out, F.when(last_in_chunk, F.col("_carry_next")).otherwise(F.lead(value).over(w))
        )
    return result.drop("_carry_prev", "_carry_next")
