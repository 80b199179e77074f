"""Operators on whole corpora against brute-force versions and exact round trips."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from calltrace.llm import components, language_id, models, packing, simhash, vector_search, weak_labels


def plain_print(text: str | None) -> int:
    """Fingerprint bit by bit."""
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_pairs_equal_all_pairs(spark):
    pick = random.Random(1)
    prints = set()
    for _ in range(60):
        base = pick.getrandbits(64)
        for _ in range(6):
            base ^= sum(1 << b for b in {pick.randrange(64) for _ in range(pick.randrange(5))})
            prints.add(base - (1 << 64) if base >> 63 else base)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    for most in (0, 1, 3, 4):
        found = {tuple(sorted(r)) for r in simhash.near_pairs(frame, most).collect()}
        assert found == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= most}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(70, 70), (-5, 80), (80, -5)]
    random.Random(2).shuffle(edges)
    found = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()}
    expected = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 60)} | {80: -5}
    assert {a: b for a, b in found.items() if a != b} == expected


def test_top_k_equals_all_scores(spark):
    pick = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(pick.integers(-9, 9, (700, 12)))]
    vectors += [(1000 + i, vectors[5][1]) for i in range(40)]  # ties
    vectors += [(2000, [1, 2]), (2001, [3, 4]), (2002, []), (2003, None), (None, vectors[0][1])]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>").withColumn("hash", F.lit(1)).withColumn("block", F.lit("x"))
    asked = [v for v in vectors if v[0] is not None and v[0] % 20 == 0]
    found = defaultdict(list)
    for r in sorted(vector_search.top_k(frame, frame.where("vec_id % 20 = 0"), 7).collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(found[r.query_id]) + 1
        found[r.query_id].append((r.vec_id, r.score))
    expected = {}
    for query_id, query in asked:
        scores = [(-int(np.dot(v, query)), i) for i, v in vectors if i is not None and v and query and len(v) == len(query) and i != query_id]
        if scores:
            expected[query_id] = [(i, -s) for s, i in sorted(scores)[:7]]
    assert found == expected


def test_only_finite_vectors_are_usable(spark):
    rows = [([1.0, 2.0],), ([],), (None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([-float("inf"), 1.0],)]
    frame = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] or False for r in frame.select(vector_search.usable(F.col("v"))).collect()] == [True] + [False] * 6


def test_phrases_equal_a_search_in_the_sample():
    samples = {"a": "the river and the stone", "b": "der fluss und der stein"}
    parser = language_id.Parser(samples)
    for text in ("the stone river", "und der river", "zzz", "x"):
        for number, lang in enumerate(parser.languages):
            sample, phrases, at = parser.encode(samples[lang]).tobytes(), 0, 0
            codes = parser.encode(text).tobytes()
            while at < len(codes):
                end = at + 1
                while end < len(codes) and codes[at : end + 1] in sample:
                    end += 1
                phrases, at = phrases + 1, end
            assert parser.phrases([text])[0, number] == phrases


def test_a_worker_holds_one_model():
    first = models.held(Counter, "a")
    assert models.held(Counter, "a") is first
    models.held(Counter, "b")
    assert models.held(Counter, "a") is not first


def test_index_ranks_by_bm25():
    pieces = [packing.Piece(i, 0, np.array(x), len(x)) for i, x in enumerate(([1, 2, 3], [1, 9, 9, 9], [2, 3, 3], [7, 8]))]
    assert packing.Index(pieces).ranked(0).tolist()[:3] == [0, 2, 1]


def test_votes_are_weighed_by_their_agreement():
    pick = random.Random(4)
    counts = defaultdict(int)
    for _ in range(20_000):
        good = pick.random() < 0.7
        counts[tuple(None if pick.random() < 0.1 else int(good == (pick.random() < right)) for right in (0.95, 0.9, 0.85, 0.5))] += 1
    found = weak_labels.posteriors(sorted(counts.items(), key=str))
    assert found[1, 1, 1, 0] > 0.97 and found[0, 0, 0, 1] < 0.05
    assert abs(found[1, 1, 0, 0] - found[1, 1, 0, 1]) < 0.05  # a coin adds nothing
