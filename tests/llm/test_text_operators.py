"""Operators on single texts against plain versions of what they compute."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from calltrace.llm import queries, secret_scan


def measures(text: str | None) -> tuple:
    """Quality measures by plain counting."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed,
    )


def plain_spans(text: str | None, rules) -> list[tuple[str, int, int]]:
    """Every rule on every text, without an index."""
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_trigram_queries_follow_the_pattern():
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [{frozenset({b"aki", b"kia"})}]
    assert secret_scan.trigram_query("x(abc|defg)?y") == []
    assert secret_scan.trigram_query("(abc|defg)[0-9]") == [{frozenset({b"abc"}), frozenset({b"def", b"efg"})}]
