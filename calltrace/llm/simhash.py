"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are cut into segments, so few that two linked fingerprints differ
by at most one bit in at least one of them.  Each fingerprint looks up, in a
table of that segment, its own value and every value with one set bit cleared;
the side that has the extra bit thus finds the other.  The whole distance is
then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrace.llm.components import components, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint as a signed 64-bit number; zero for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII blanks only
    count = max(1, len(words) - shingle_words + 1) if words else 0
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK):
        hashes = [xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, min(count, start + BLOCK))]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in column ``print`` that differ in at most ``max_bits`` bits."""
    segments = max_bits // 2 + 1
    width = -(-64 // segments)
    cut = prints.select("print", F.explode(F.array(*map(F.lit, range(segments)))).alias("segment"))
    moved = F.call_function("shiftrightunsigned", "print", F.col("segment") * width)
    table = cut.withColumn("value", moved.bitwiseAND((1 << width) - 1 if width < 64 else -1))
    one = F.lit(1).cast("long")
    set_bits = F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda bit: F.getbit("value", bit) == 1)
    cleared = F.transform(set_bits, lambda bit: F.col("value").bitwiseXOR(F.call_function("shiftleft", one, bit)))
    lookups = table.withColumn("value", F.explode(F.concat(F.array("value"), cleared)))
    far = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = lookups.withColumnRenamed("print", "a").join(table.withColumnRenamed("print", "b"), ["segment", "value"])
    return found.where((F.col("a") != F.col("b")) & (far <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of every document: doc_id, print (long) and component_id, the smallest doc_id of its group.

    A NULL or empty text has fingerprint zero and is linked like any other.
    Equal fingerprints are one node of the graph, so large groups of copies add
    rows to the result and nothing to the search.  A NULL doc_id never names a
    group unless the group has no other.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")))
    nodes = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_pairs(nodes.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.select("print", "root").join(groups, "root").drop("root"), "print")
