"""Tell a text's language by how well labelled text of each language explains it.

A text is cut, from left to right, into the longest phrases that occur in a
language's sample.  The language that needs the fewest phrases per character
wins.  A suffix automaton of the sample finds the phrases; where it has no
transition, a new phrase starts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrace.llm import models

EXCERPTS, EXCERPT_CHARS = 64, 640  # the sample of each language: so many documents, so much of each
SYMBOLS = 64  # letters told apart; the rest are one symbol
LANE = 512  # characters parsed at one go; a phrase ends at a lane's end
BLOCK_CHARS = 1 << 22
NEW_PHRASE = 1 << 30
UNKNOWN = "und"


def learn(docs: DataFrame) -> dict[str, str]:
    """A bounded sample of text for each language in ``docs`` (text, lang).

    Documents are dealt into ``EXCERPTS`` groups by hash and each group gives an
    excerpt of one, so that a language with many rows costs no more than one with few.
    """
    labelled = docs.where("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("hash"))
    start = F.pmod("hash", F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    groups = labelled.groupBy("lang", F.pmod("hash", F.lit(EXCERPTS)).alias("part"))
    rows = groups.agg(F.min(F.struct("hash", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("text"))).alias("one")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["part"])):
        samples.setdefault(row["lang"], []).append(row["one"]["text"])
    return {lang: "\n".join(texts).lower() for lang, texts in samples.items()}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of each state; from state 0, exactly the substrings can be spelled."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if length[target] > length[state] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return steps


class Parser:
    """Counts the phrases that each language needs for a text."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        letters = Counter(c for text in samples.values() for c in text if c.isalpha())
        self.symbol = np.ones(0x110000, dtype=np.uint8)  # 0 pads lanes, 1 is anything else
        for i, (letter, _) in enumerate(letters.most_common(SYMBOLS - 2)):
            self.symbol[ord(letter)] = i + 2
        self.tables = [self.table(self.encode(samples[lang])) for lang in self.languages]

    def encode(self, text: str) -> np.ndarray:
        return self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]

    def table(self, symbols: np.ndarray) -> np.ndarray:
        """Next state by state and symbol, flagged where a new phrase starts."""
        steps = suffix_automaton(symbols.tolist())
        restart = np.full(SYMBOLS, NEW_PHRASE, dtype=np.int32)
        for symbol, state in steps[0].items():
            restart[symbol] = state | NEW_PHRASE
        table = np.tile(restart, (len(steps), 1))
        for state, found in enumerate(steps[1:], 1):
            table[state, list(found)] = list(found.values())
        table[:, 0] = np.arange(len(steps))
        return table.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        codes = [self.encode(t) for t in texts]
        lanes = [-(-len(c) // LANE) for c in codes]
        grid = np.zeros((sum(lanes), LANE), dtype=np.uint8)
        at = 0
        for code, count in zip(codes, lanes):
            grid[at : at + count].reshape(-1)[: len(code)] = code
            at += count
        owner = np.repeat(np.arange(len(texts)), lanes)
        columns = np.ascontiguousarray(grid.T).astype(np.int32)
        result = np.zeros((len(texts), len(self.tables)))
        for language, table in enumerate(self.tables):
            state = np.zeros(grid.shape[0], dtype=np.int32)
            count = np.zeros(grid.shape[0], dtype=np.int32)
            for column in columns:
                step = table[state * SYMBOLS + column]
                count += step >> 30
                state = step & (NEW_PHRASE - 1)
            result[:, language] = np.bincount(owner, count, minlength=len(texts))
        return result

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and lead of each text: 0 if the second language needs as few phrases, towards 1 if far more."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        counts = self.phrases(texts) + 1
        best = counts.argmin(axis=1)
        ranked = np.sort(counts, axis=1)
        lead = 1 - ranked[:, 0] / ranked[:, 1] if len(self.languages) > 1 else np.ones(len(texts))
        known = [any(map(str.isalpha, t)) for t in texts]
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, lead, 0.0).tolist()


def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(dict(samples))


def language(text: Column, samples: dict[str, str]) -> Column:
    """Predicted language of each whole text, as (lang, score) with a score from 0 to 1.

    A text that is NULL or has no letter gets ``und`` and 0.  Equal phrase counts
    go to the language first in the alphabet.
    """
    fixed = tuple(sorted(samples.items()))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = models.held(parser, fixed)
        for texts in batches:
            langs, scores, block, size = [], [], [], 0
            for i, text in enumerate(texts):
                block.append((text or "").lower())
                size += len(block[-1])
                if size >= BLOCK_CHARS or i == len(texts) - 1:
                    found = model.predict(block)
                    langs += found[0]
                    scores += found[1]
                    block, size = [], 0
            yield pd.DataFrame({"lang": langs, "score": scores}, columns=["lang", "score"])

    return predict(text)
