"""Deal documents into shards of equal counts on a consistent-hash ring.

Each shard owns many points of the ring, and a document belongs to the next
point clockwise.  A shard takes only its even share of the rows; documents
beyond it continue clockwise to the next shard with room.  So counts differ by
one at most, and most documents stay where the ring alone would put them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS_LOG2 = 16  # the ring is cut into this many cells, which bounds the plan's size
POINTS = 256  # points of each shard on the ring


def ring(shards: int) -> list[int]:
    """Shard that owns each cell: that of the next point clockwise."""
    from xxhash import xxh64_intdigest

    cells = 1 << CELLS_LOG2
    owners: dict[int, int] = {}
    for shard in range(shards):
        for point in range(POINTS):
            owners.setdefault(xxh64_intdigest(f"{shard}/{point}") % cells, shard)
    owner, owned = owners[min(owners)], [0] * cells
    for cell in reversed(range(cells)):
        owner = owned[cell] = owners.get(cell, owner)
    return owned


def placements(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each cell go where: (cell, first rank, end rank, shard, first slot)."""
    rows, owners = sum(counts.values()), ring(shards)
    room = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    slots, placed, waiting = [0] * shards, [], []

    def put(cell: int, rank: int, shard: int) -> int:
        taken = min(counts[cell] - rank, room[shard])
        if taken:
            placed.append((cell, rank, rank + taken, shard, slots[shard]))
            room[shard] -= taken
            slots[shard] += taken
        return rank + taken

    for cell in sorted(counts):
        if (rank := put(cell, 0, owners[cell])) < counts[cell]:
            waiting.append((cell, rank))
    for cell, rank in waiting:
        at = cell
        while rank < counts[cell]:
            at = (at + 1) % len(owners)
            rank = put(cell, rank, owners[at])
    return placed


def deal(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 length plus one; a NULL text counts as empty.
    Slots count up from zero within a shard.  Repeated rows and rows with a
    NULL doc_id are dealt like any others.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("position", F.xxhash64("doc_id", "text_crc32"))
    rows = rows.withColumn("cell", F.shiftrightunsigned("position", 64 - CELLS_LOG2).cast("int"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        placements(counts, shards), "cell int, first long, end long, shard int, first_slot long"
    )
    in_cell = Window.partitionBy("cell").orderBy("position", "doc_id", "text_crc32")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell) - 1)
    found = ranked.join(F.broadcast(plan), "cell").where("rank >= first and rank < end")  # at most one range per cell and shard
    return found.select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
