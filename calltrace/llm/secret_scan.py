"""Find secrets with patterns that a trigram index narrows down.

Every match of a pattern holds certain trigrams.  They are derived from the
pattern as a Boolean query.  Each block of texts gets an inverted index of the
trigrams that some query asks for; intersecting its postings leaves the few
texts that a pattern is run on.  A pattern without mandatory trigrams runs on
all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product
from re import _constants as sre
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20  # text that one index covers
MAX_STRINGS = 64  # spellings of a literal run that a query lists


class Rule(NamedTuple):
    """A pattern, the group whose length counts, and the least length of a secret."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
RULES = (
    *BASE_RULES,
    # Up to the end line; where that is missing, as far as the text can be part of the key.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\S]*?-----END [A-Z ]*PRIVATE KEY-----|[\w\s+/=:,-]*)"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)


def spellings(parsed: Iterable) -> set[str] | None:
    """All lower-case strings that a part of a pattern can match, if they are few."""
    found = {""}
    for op, value in parsed:
        if op is sre.LITERAL:
            options = {chr(value).lower()}
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in value):
            options = {chr(char).lower() for _, char in value}
        elif op is sre.SUBPATTERN:
            options = spellings(value[-1])
        elif op is sre.BRANCH:
            parts = [spellings(part) for part in value[1]]
            options = None if None in parts else set().union(*parts)
        elif op is sre.MAX_REPEAT and value[:2] == (0, 1):
            options = (inner := spellings(value[2])) and inner | {""}
        else:
            options = None
        if options is None or len(found) * len(options) > MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def trigrams(text: str) -> frozenset[bytes]:
    raw = text.encode()
    return frozenset(raw[i : i + 3] for i in range(len(raw) - 2))


def trigram_query(pattern: str) -> list[set[frozenset[bytes]]]:
    """Clauses that every matching text fulfils: of each, one set of trigrams is there in full."""
    clauses, run = [], []

    def close() -> None:
        strings = spellings(run) or {""}
        if min(map(len, strings)) >= 3:
            clauses.append({trigrams(s) for s in strings})
        run.clear()

    for part in _parser.parse(pattern):
        if spellings([*run, part]) is None:
            close()
        if spellings([part]) is not None:
            run.append(part)
    close()
    return clauses


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        wanted = sorted({t for _, _, query in self.rules for clause in query for group in clause for t in group})
        self.number = {t: i for i, t in enumerate(wanted)}
        self.slot = np.zeros(1 << 24, dtype=np.uint16)  # trigram to its number plus one
        for t, i in self.number.items():
            self.slot[int.from_bytes(t)] = i + 1

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """Table of trigram numbers by texts: whether the text holds the trigram."""
        table = np.zeros((len(self.number), len(texts)), dtype=bool)
        joined = np.frombuffer(b"\0\0".join(texts).lower(), dtype=np.uint8)
        if len(joined) < 3:
            return table
        code = joined[:-2].astype(np.uint32) << 16
        code |= joined[1:-1].astype(np.uint32) << 8
        code |= joined[2:]
        slots = self.slot[code]
        at = np.flatnonzero(slots)
        starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
        table[slots[at] - 1, np.searchsorted(starts, at, side="right") - 1] = True
        return table

    def candidates(self, query: list, table: np.ndarray) -> np.ndarray:
        """Texts that fulfil every clause, by intersecting and joining postings."""
        left = np.ones(table.shape[1], dtype=bool)
        for clause in query:
            left &= np.any([np.all([table[self.number[t]] for t in group], axis=0) for group in clause], axis=0)
        return np.flatnonzero(left)

    def scan_block(self, texts: list[str], raw: list[bytes]) -> list[list[tuple[str, int, int]]]:
        found: list[list] = [[] for _ in texts]
        table = self.postings(raw)
        for order, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, table):
                for match in pattern.finditer(texts[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[i].append((match.start(), order, match.end()))
        return [[(self.rules[order][0].kind, start, end) for start, order, end in sorted(spans)] for spans in found]

    def scan(self, texts: Iterable[str | None]) -> Iterator[list[tuple[str, int, int]]]:
        """Spans (kind, start, end) of each text, by start and then in the order of the rules."""
        block: list[str] = []
        raw: list[bytes] = []
        size = 0
        for text in texts:
            block.append(text or "")
            raw.append(block[-1].encode("utf-8", "replace"))
            size += len(raw[-1])
            if size >= BLOCK_BYTES:
                yield from self.scan_block(block, raw)
                block, raw, size = [], [], 0
        if block:
            yield from self.scan_block(block, raw)


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Secrets of each whole text as an array of (kind, start, end), counted in characters, end exclusive.

    A NULL or empty text has none.  Spans of different kinds may overlap.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in scanner(rules).scan(texts)], dtype=object)

    return find(text)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each stretch of secrets replaced by the kind of its first one."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Each text with its secrets masked; a NULL text stays NULL."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = scanner(rules).scan(texts)
            yield pd.Series([t if not spans else mask(t, spans) for t, spans in zip(texts, found)], dtype=object)

    return clean(text)
