"""Vehicle sessions kept up to date while log lines arrive, late lines included.

Every batch joins its lines with the sessions that are still open.  Sessions
that ended before the latest collection day are then closed: they move to the
closed parts and leave the open state, which so holds about a day's sessions.
Late lines close as parts of their own.  ``current_sessions`` joins all parts,
so a late line extends a closed session, links two, or stands alone, and no
session shows in its old form.

When to close is only a matter of size, never of correctness.  It follows the
day folders of the lines, not their times, so a clock that runs far ahead
closes nothing too early.  Each batch writes to a folder of its own and then
marks it as done.  A batch that is repeated after a failure starts from the same
open state and replaces what it wrote, and readers ignore unmarked batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from calltrace.operators import sessions as S
from calltrace.sources import logs

DAY_US = 86_400_000_000
PART_COLUMNS = ["vehicle_id", "function_name", "first_us", "last_us", "lines", "starts"]


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _parts(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, f"{root}/parts", f"{S.PARTS_SCHEMA}, batch_id BIGINT, open BOOLEAN")


def _batch(root: str, gap_seconds: int) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = logs.type_log_lines(batch)
        today = (events.agg(F.max(F.unix_date("log_date"))).first()[0] or 0) * DAY_US
        before = _parts(spark, root).where((F.col("batch_id") == batch_id - 1) & F.col("open")).select(PART_COLUMNS)
        joined = S.join_parts(S.session_parts(events, gap_seconds).unionByName(before), ["vehicle_id"], gap_seconds)

        # Sessions near the latest collection day stay open, the others close.
        session_end = F.max("last_us").over(Window.partitionBy("vehicle_id", "session_us"))
        near = (session_end >= today - gap_seconds * 1_000_000) & (F.col("session_us") < today + 2 * DAY_US)
        joined.select(*PART_COLUMNS, near.alias("open")).write.mode("overwrite").partitionBy("open").parquet(f"{root}/parts/batch_id={batch_id}")
        spark.range(1).write.mode("overwrite").parquet(f"{root}/done/batch_id={batch_id}")

    return handle


def start_sessions(
    lines: DataFrame, root: str, gap_seconds: int = S.GAP_SECONDS, processing_time: str | None = None
) -> StreamingQuery:
    """Start keeping the sessions of ``lines``, a stream of raw log lines, under the folder ``root``.

    Without ``processing_time`` the query reads what has arrived and stops; a
    later start goes on from there.
    """
    writer = lines.writeStream.foreachBatch(_batch(root, gap_seconds)).option("checkpointLocation", f"{root}/checkpoint")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def current_sessions(spark: SparkSession, root: str, gap_seconds: int = S.GAP_SECONDS) -> DataFrame:
    """All sessions of the lines that have arrived so far."""
    done = _stored(spark, f"{root}/done", "id BIGINT, batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    parts = _parts(spark, root).where((F.col("batch_id") == done) | ((F.col("batch_id") < F.lit(done)) & ~F.col("open")))
    return S.sessions(parts.select(PART_COLUMNS), gap_seconds)
