"""Ranked lexical search over a stored inverted index.

``build_index`` cuts the documents into shards of bounded size.  Each shard
holds the posting list of every term in compressed blocks, each with bounds on
what it can add to a score.  ``search`` brings the blocks of the queries' terms
together by shard and runs Block-Max MaxScore there:

* lists that cannot lift a document into the top k even together are not
  essential; only documents of the essential lists become candidates;
* on the other lists, a candidate's block bound is added first, and the block
  is decompressed only if the candidate can still win.

The best k of each shard are then merged.  Nothing passes through the driver
but the number of queries.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # runs of ASCII letters and digits and of all other characters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# For each byte of UTF-8 text: itself in lower case if terms may hold it, else a blank.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

SHARD_BYTES, SHARD_DOCS = 1 << 24, 1 << 15
PIECE_BYTES = 1 << 22  # text whose terms are in memory at once
BLOCK_POSTINGS = 128
WINDOW_DOCS = 4096  # documents scored before the limit for the top k is raised
QUERY_BLOCK = 500  # queries that a task answers at once
NO_ID = np.iinfo(np.int64).min  # stands for a NULL id in a shard

INDEX_SCHEMA = "shard long, term string, last long, postings long, peak long, shortest double, data binary"


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    at = 0
    while at < len(text):
        cut = text.find(b" ", at + PIECE_BYTES)
        cut = len(text) if cut < 0 else cut
        yield text[at:cut].split()
        at = cut


class Shard:
    """Documents gathered for one shard of the index."""

    def __init__(self) -> None:
        self.terms: defaultdict[bytes, int] = defaultdict()
        self.terms.default_factory = self.terms.__len__
        self.ids: list[int] = []
        self.counts: list[tuple[np.ndarray, np.ndarray]] = []
        self.bytes = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        spelled = (text or "").encode().translate(TERM_BYTES)
        found = [np.fromiter(map(self.terms.__getitem__, part), dtype="int64") for part in pieces(spelled)]
        self.counts.append(np.unique(np.concatenate([*found, np.empty(0, "int64")]), return_counts=True))
        self.ids.append(NO_ID if pd.isna(doc_id) else int(doc_id))
        self.bytes += len(spelled)

    def full(self) -> bool:
        return self.bytes >= SHARD_BYTES or len(self.ids) >= SHARD_DOCS

    def rows(self, number: int) -> pd.DataFrame:
        """One row per block of postings, and one with the empty term for the documents' ids and lengths.

        Documents are numbered by ascending id, so that of equal scores the first one wins.
        """
        order = np.argsort(np.array(self.ids), kind="stable")
        counts = [self.counts[i] for i in order]
        lengths = np.array([tf.sum() for _, tf in counts], dtype="int64")
        doc = np.repeat(np.arange(len(counts)), [len(tf) for _, tf in counts])
        term, tf = (np.concatenate(part) for part in zip(*counts))
        by_term = np.argsort(term, kind="stable")
        term, doc, tf = term[by_term], doc[by_term], tf[by_term].astype("int64")

        start = np.flatnonzero(np.diff(term, prepend=-1))
        place = np.arange(len(term)) - np.repeat(start, np.diff(start, append=len(term)))
        start = np.flatnonzero(place % BLOCK_POSTINGS == 0)
        end = np.append(start[1:], len(term))
        packed = np.stack([doc, tf]).astype("uint32")
        names = list(self.terms)
        ratio = lengths[doc] / tf
        blocks = {
            "term": [names[t].decode() for t in term[start].tolist()],
            "last": doc[end - 1],
            "postings": end - start,
            "peak": np.maximum.reduceat(tf, start) if len(start) else [],
            "shortest": np.minimum.reduceat(ratio, start) if len(start) else [],
            "data": [zlib.compress(packed[:, a:b].tobytes(), 1) for a, b in zip(start.tolist(), end.tolist())],
        }
        documents = np.stack([np.array(self.ids, dtype="int64")[order], lengths]).tobytes()
        about = {"term": [""], "last": [lengths.sum()], "postings": [(lengths > 0).sum()], "peak": [0], "shortest": [0.0], "data": [documents]}
        return pd.concat([pd.DataFrame(about), pd.DataFrame(blocks)]).assign(shard=number)


def index_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = TaskContext.get().partitionId() << 32
    shard = Shard()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shard.add(doc_id, text)
            if shard.full():
                yield shard.rows(number)
                number, shard = number + 1, Shard()
    if shard.ids:
        yield shard.rows(number)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index every row of ``docs`` (doc_id, text) under the new folder ``path``, and return the stored index.

    A NULL or empty text has no terms.  Rows may repeat or lack an id; each
    counts as a document of its own.  Other columns are not read.
    """
    shards = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(index_shards, INDEX_SCHEMA)
    shards.write.parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def query_terms(text: Column) -> Column:
    """Distinct terms of a text, split as the indexed ones are."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0)))


class Postings:
    """The blocks of one term in one shard, and the most each can add to a score."""

    def __init__(self, rows: pd.DataFrame, documents: int, words: int) -> None:
        self.weight = int(rows["weight"].iloc[0])
        self.last = rows["last"].to_numpy()
        self.data = rows["data"].to_numpy()
        # A score part falls with (length / frequency) and rises with the frequency.
        # One length unit less and one point more make up for rounding down.
        saturation = 1000 + 72 / rows["peak"].to_numpy() + 720 * rows["shortest"].to_numpy() * documents / words
        self.bound = self.weight * (np.floor(1e9 / saturation).astype("int64") + 1)
        self.block = cache(self.decompressed)

    def decompressed(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        doc, tf = np.frombuffer(zlib.decompress(self.data[number]), dtype="uint32").reshape(2, -1).astype("int64")
        return doc, tf

    def between(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Postings of the documents from ``first`` up to ``end``."""
        a, b = np.searchsorted(self.last, [first, end - 1])
        blocks = [self.block(i) for i in range(a, min(b + 1, len(self.last)))]
        if not blocks:
            return np.empty(0, "int64"), np.empty(0, "int64")
        doc, tf = (np.concatenate(part) for part in zip(*blocks))
        inside = slice(*np.searchsorted(doc, [first, end]))
        return doc[inside], tf[inside]


def best_in_shard(lists: list[Postings], norm: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents of highest score above 0 in a shard, ties to the first, by Block-Max MaxScore."""

    def part(terms: Postings, doc: np.ndarray, tf: np.ndarray) -> np.ndarray:
        return terms.weight * (1_000_000_000 * tf // (1000 * tf + 8 * norm[doc]))

    lists = sorted(lists, key=lambda terms: terms.bound.max())
    together = np.cumsum([0, *(terms.bound.max() for terms in lists)])  # most that the first lists can add
    top, scores, limit = np.empty(0, "int64"), np.empty(0, "int64"), 0
    for first in range(0, len(norm), WINDOW_DOCS):
        end = min(first + WINDOW_DOCS, len(norm))
        others = int(np.searchsorted(together, limit, side="right")) - 1
        if others == len(lists):
            break
        total = np.zeros(end - first, dtype="int64")
        for terms in lists[others:]:
            doc, tf = terms.between(first, end)
            total[doc - first] += part(terms, doc, tf)
        doc = np.flatnonzero(total)
        total, doc = total[doc], doc + first
        for i in range(others - 1, -1, -1):
            terms = lists[i]
            block = np.searchsorted(terms.last, doc)
            bound = np.append(terms.bound, 0)[block]
            open_ = total + bound + together[i] > limit
            total, doc, block = total[open_], doc[open_], block[open_]
            for number in np.unique(block[block < len(terms.last)]).tolist():
                held, tf = terms.block(number)
                rows = np.flatnonzero(block == number)
                at = np.minimum(np.searchsorted(held, doc[rows]), len(held) - 1)
                found = held[at] == doc[rows]
                rows, at = rows[found], at[found]
                total[rows] += part(terms, held[at], tf[at])
        top, scores = np.append(top, doc[total > limit]), np.append(scores, total[total > limit])
        best = np.lexsort((top, -scores))[:k]
        top, scores = top[best], scores[best]
        limit = int(scores[-1]) if len(scores) == k else 0
    return top, scores


def answers(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best k documents of one shard for each query, from the blocks of the queries' terms."""
    about = rows[rows["term"] == ""].iloc[0]
    documents, words = int(about["documents"]), int(about["words"])
    ids, lengths = np.frombuffer(about["data"], dtype="int64").reshape(2, -1)
    norm = 10 + 90 * lengths * documents // words
    rows = rows[rows["term"] != ""].sort_values(["term", "last"])
    names = rows["term"].to_numpy()
    start = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)]).tolist()
    lists = {names[a]: Postings(rows.iloc[a:b], documents, words) for a, b in zip(start, [*start[1:], len(names)])}
    found = []
    for query, terms in dict(about["queries"]).items():
        top, scores = best_in_shard([lists[term] for term in terms if term in lists], norm, k)
        found.append(pd.DataFrame({"query": query, "doc_id": ids[top], "score": scores}))
    return pd.concat(found)


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k indexed documents that match each query best, as (query, rank, doc_id, score).

    ``queries`` has the columns query (long) and text; rows with the same query
    put their terms together, also where it is NULL.  The score is BM25 in whole
    numbers: a rare term weighs more, and further occurrences and longer
    documents add less.  Documents with a score of 0 are left out; of equal
    scores, the smaller id comes first and NULL before all.  Queries without
    terms and an empty index give no rows.
    """
    asked = queries.select(F.coalesce("query", F.lit(NO_ID)).alias("query"), query_terms(F.col("text")).alias("terms"))
    parts = F.ceil(asked.select(F.count_distinct("query")).scalar() / QUERY_BLOCK)
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query"), F.greatest(parts, F.lit(1))))
    terms = asked.select("part", F.explode("terms").alias("term")).distinct()

    held = index.where("term != ''").join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("postings").alias("held"))
    totals = index.where("term = ''").agg(F.sum("postings").alias("documents"), F.sum("last").alias("words"))
    documents, words = (totals.select(c).scalar() for c in ("documents", "words"))
    weight = F.floor(1000 * F.log(((2 * documents + 2) / (2 * F.col("held") + 1)).cast("double")))
    weighed = terms.join(held.select("term", weight.alias("weight")), "term")

    merged = asked.groupBy("part", "query").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    packs = merged.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("query", "terms"))).alias("queries"))
    packs = packs.withColumns({"term": F.lit(""), "documents": documents, "words": words}).where("words > 0")
    wanted = weighed.unionByName(packs, allowMissingColumns=True)
    matches = index.select("shard", "term", "last", "peak", "shortest", "data").join(wanted, "term")
    best = matches.groupBy("shard", "part").applyInPandas(lambda rows: answers(rows, k), "query long, doc_id long, score long")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*[F.when(F.col(c) != NO_ID, F.col(c)).alias(c) if c in ("query", "doc_id") else c for c in ("query", "rank", "doc_id", "score")])
