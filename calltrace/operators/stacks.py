"""Stacks of calls that are open at the same time on one thread, as a flame graph shows them.

A thread's calls are swept in time order.  To spread a busy thread over many
tasks, its time is cut into chunks, and each chunk starts with the calls that
are still open from earlier ones.  Only chunks in which a call starts or ends
exist, so one call that stays open for months adds no empty chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltrace.functions import columns as C
from calltrace.operators import ordered as O
from calltrace.operators import pairing

THREAD = ("log_date", "vehicle_id", "thread")
THREAD_FUNCTION = ("log_date", "vehicle_id", "function_name", "thread")
# Lines of one instant count in the order in which their files were uploaded.
UPLOAD_ORDER = ("uploaded_at", "path", "line_no")

MAX_STACKS = 100_000  # stacks whose times a task holds before it passes them on


def thread_calls(events: DataFrame, chunk_seconds: int | None = None, groups: O.Groups | None = None) -> DataFrame:
    """Start rows of valid events, each with ``next_ts_us``, its end; paired per day, vehicle, function and thread."""
    return pairing.start_rows(pairing.level_events(events, THREAD_FUNCTION, UPLOAD_ORDER, chunk_seconds, groups))


def open_times(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sweep chunks of calls, one after the other, and add up how long each stack was open.

    Rows come in time order: a call's ``name`` where it opens, and NULL where it
    closes.  A row without a call ends the chunk.
    """
    times: dict[tuple[str, str], int] = {}
    stack: dict[str, str] = {}  # open calls in the order of their starts
    last = 0

    def found() -> pd.DataFrame:
        rows = [(*key, us) for key, us in times.items()]
        times.clear()
        return pd.DataFrame(rows, columns=["stack", "vehicle_id", "self_us"])

    for batch in batches:
        for vehicle, at, call, name in zip(batch["vehicle_id"], batch["at_us"], batch["call"], batch["name"]):
            if stack and at > last:
                key = ";".join(stack.values()), vehicle
                times[key] = times.get(key, 0) + at - last
            last = at
            if call is None:
                stack.clear()
                continue
            while call in stack and (name or f"{call}+" in stack):  # a file delivered twice repeats its calls
                call += "+"
            if name is None:
                del stack[call]
            else:
                stack[call] = name
        if len(times) > MAX_STACKS:
            yield found()
    yield found()


def call_stacks(events: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """How long exactly each stack of calls was open, as (stack, self_us, vehicles).

    ``events`` are valid lines with thread, uploaded_at, path and line_no.  The
    calls of a (log_date, vehicle_id, thread) that are open at an instant form
    one stack, earliest start first; a NULL thread is a thread too.  A call is
    open from its start up to, but not including, its end.  Calls without an
    end are left out.  The times add up to the time with any call open.
    """
    groups = O.measure(events, THREAD_FUNCTION) if chunk_seconds is None else None
    calls = thread_calls(events, chunk_seconds, groups)
    chunk_seconds = chunk_seconds or O.DEFAULT_CHUNK_SECONDS
    width = chunk_seconds * 1_000_000
    closed = calls.where("next_ts_us > ts_us").select(
        F.struct(*THREAD).alias("thread"),
        F.concat_ws(":", "path", "line_no").alias("call"),
        F.col("function_name").alias("name"),
        F.struct("ts_us", *UPLOAD_ORDER).alias("started"),
        O.chunk_of("ts_us", chunk_seconds).alias("first"),
        O.chunk_of("next_ts_us", chunk_seconds).alias("last"),
        F.col("next_ts_us").alias("end_us"),
    )

    def row(chunk: str | Column, at: Column, name: Column) -> Column:
        return F.struct((F.col(chunk) if isinstance(chunk, str) else chunk).alias("chunk"), at.alias("at_us"), name.alias("name"))

    edges = closed.select("thread", "call", "started", F.explode(F.array(
        row("first", F.col("started.ts_us"), F.col("name")), row("last", F.col("end_us"), F.lit(None).cast("string"))
    )).alias("edge")).select("thread", "call", "started", "edge.*")

    # The chunks of each thread in which calls start or end, each up to the next one.
    chunks = edges.select("thread", "chunk").distinct()
    following = F.lead("chunk").over(Window.partitionBy("thread").orderBy("chunk"))
    borders = chunks.select("thread", "chunk", (following * width).alias("at_us")).where("at_us IS NOT NULL")
    # Calls still open when a later chunk starts.
    carried = closed.where("first < last").join(chunks, "thread").where("chunk > first AND chunk <= last")
    carried = carried.select("thread", "chunk", "call", "started", (F.col("chunk") * width).alias("at_us"), "name")

    rows = edges.unionByName(carried).unionByName(borders, allowMissingColumns=True)
    # A call has as many rows here as it had lines, so the sweep needs as many tasks as the pairing.
    tasks = [groups.tasks] if groups and O.many(events, groups) else []
    ordered = rows.repartition(*tasks, "thread", "chunk").sortWithinPartitions("thread", "chunk", "at_us", F.col("call").isNull(), F.col("name").isNull(), "started")
    swept = ordered.select("thread.vehicle_id", "at_us", "call", "name").mapInPandas(open_times, "stack string, vehicle_id string, self_us long")
    per_vehicle = swept.groupBy("stack", "vehicle_id").agg(F.sum("self_us").alias("self_us"))
    return per_vehicle.groupBy("stack").agg(F.sum("self_us").alias("self_us"), F.count("*").alias("vehicles"))


def project_thread_calls(starts: DataFrame) -> DataFrame:
    """Paired start rows as calls, with their thread."""
    return starts.select(
        "vehicle_id",
        "function_name",
        "thread",
        C.micros_to_timestamp("ts_us").alias("start_time"),
        C.call_duration("ts_us", "next_ts_us").alias("function_duration"),
        "log_date",
    )
