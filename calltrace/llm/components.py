"""Connected components of a graph given by its edges."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MAX_NODES = 1_000_000  # nodes that a task links before it passes them on


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate results that all executors see: the session's, or a new one where none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def contracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace edges by as few that link the same nodes: each node with the smallest one it reaches here."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = node = above[parent]
        return node

    def stars() -> pd.DataFrame:
        found = [(node, top(node)) for node in above]
        above.clear()
        return pd.DataFrame([(a, b) for a, b in found if a != b], columns=["a", "b"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        if len(above) > MAX_NODES:
            yield stars()
    yield stars()


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach, as (node, root).

    ``edges`` has columns a and b, both long.  Every task first thins out the
    edges that it holds.  Every round then hangs each node's larger
    neighbours, then its smaller ones, on its smallest neighbour; the number of
    edges never grows, and a component ends as a star around its root.
    """
    edges = stored(edges.select("a", "b").mapInPandas(contracted, "a long, b long").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest).mapInPandas(contracted, "a long, b long").distinct())
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
