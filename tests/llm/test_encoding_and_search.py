"""Byte-pair encoding, ranked search and spelling variants against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import floor, log

import duckdb
import pytest

from calltrace.llm import queries, ranked_search, spelling


def terms(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs: list[tuple[int, str | None]], queries: dict[int, str], k: int) -> set[tuple]:
    """Score every document for every query."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    number, words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    spread = Counter(term for _, c in held for term in c)
    found = set()
    for query, text in queries.items():
        scores = []
        for i, c in held:
            norm = 10 + 90 * sum(c.values()) * number // words
            wanted = set(terms(text)) & c.keys()
            score = sum(floor(1000 * log((2 * number + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in wanted)
            scores.append((-score, i))
        found |= {(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return found


@pytest.mark.parametrize("docs_per_shard,window", [(1 << 15, 4096), (150, 40)])
def test_search_equals_scoring_every_document(spark, tmp_path, monkeypatch, docs_per_shard, window):
    """Skewed words over many blocks, with repeated texts, so that limits, bounds and ties all play a part."""
    pick = random.Random(8)
    names = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(names[min(299, int(pick.paretovariate(0.6)) - 1)] for _ in range(pick.choice([3, 20, 200])))) for i in range(900)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, " -- ")]
    asked = {q: " ".join(pick.choice(names[: 3 ** pick.randrange(1, 6)]) for _ in range(12)) for q in range(30)} | {77: "w0", 78: "", 79: "Unknown"}
    number = ranked_search.index_shards

    def smaller(batches):
        ranked_search.SHARD_DOCS, ranked_search.BLOCK_POSTINGS = docs_per_shard, 16
        return number(batches)

    monkeypatch.setattr(ranked_search, "index_shards", smaller)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 10)
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(2), str(tmp_path / "index"))
    answers = ranked_search.answers

    def narrower(rows, k):
        ranked_search.WINDOW_DOCS = window
        return answers(rows, k)

    monkeypatch.setattr(ranked_search, "answers", narrower)
    rows = ranked_search.search(index, spark.createDataFrame(list(asked.items()), "query long, text string"), 5).collect()
    assert len(rows) == len({(r.query, r.rank) for r in rows})
    assert {tuple(r) for r in rows} == plain_search(docs, asked, 5)


def test_benchmark_matches_equal_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    expected = con.execute(queries.BENCHMARK_MATCHES_SQL).fetchall()
    assert sorted(map(tuple, queries.benchmark_matches(spark, root).collect())) == sorted(expected)


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_forms_equal_all_pairs(spark):
    """Made-up words over few letters, so that bigrams repeat within words and many words are near each other."""
    pick = random.Random(6)
    counts: Counter = Counter()
    for _ in range(60):
        word = "".join(pick.choice("abé") for _ in range(pick.randrange(6, 11)))
        for size in (300, 25, 2, 1):
            counts[word] += size
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "a", "b", "ab", "c"]) + word[at + 1 :]
    occurrences = [(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, "clash")]
    rows = spelling.spelling_forms(spark.createDataFrame(occurrences, "word string, gram string")).collect()

    known = {w: n for w, n in counts.items() if n > 1 and len(w) >= 7}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    best = {w: min(x, key=lambda v: (-known[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if known[b] >= 10 * known[w]}

    def last(word: str) -> str:
        return last(form[word]) if word in form else word

    assert len(rows) == len(known) and len(form) > 20
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == {
        (w, n, len(near[w]), form.get(w), known.get(form.get(w)), last(w)) for w, n in known.items()
    }
