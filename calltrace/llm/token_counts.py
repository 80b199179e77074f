"""Token counts from a tokenizer compiled into a counting transducer.

A byte-pair tokenizer gives each prefix of a text exactly one last token: the
vocabulary entry that ends there and that the merge rules leave beside the
token before it.  What a later character can still change therefore depends
only on the unfinished entries at the end of the text.  Those are the states;
each transition on a character carries the change in the number of tokens.
States are built when a text first reaches them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # how the tokenizer writes a blank
CHUNK_CHARS = 1 << 16
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
MAX_STATES, MAX_WORDS = 300_000, 1_000_000  # a worker starts a table anew beyond its size


class State(dict):
    """Transitions by character: (change in tokens, next state)."""

    __slots__ = ("machine", "text", "open")

    def __init__(self, machine: TokenCounter, text: str, opened: tuple) -> None:
        self.machine, self.text, self.open = machine, text, opened

    def __missing__(self, char: str) -> tuple[int, State]:
        self[char] = step = self.machine.step(self, char)
        return step


class ChunkMap(NamedTuple):
    """What a chunk of text does to any state that enters it.

    Only ``head``, the text before the chunk's first word start, depends on the
    entering state.  ``leave`` is None when the chunk is all head.
    """

    head: str
    tokens: int
    leave: State | None


class TokenCounter:
    """Counts the tokens of a SentencePiece BPE model without begin or end tokens."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.score = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.vocab_size())
            if not any(test(i) for test in special)
        }
        self.beginnings = {piece[:n] for piece in self.score for n in range(1, len(piece))}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.words: dict[str, int] = {}
        self.start = self.state("", ((0, "", 0),))

    def state(self, text: str, opened: tuple) -> State:
        return self.states.setdefault((text, opened), State(self, text, opened))

    def last_merge(self, token: str) -> tuple[str, str] | None:
        """The two parts whose merge completes a vocabulary entry; None if the rules never build it."""
        if token not in self.halves:
            parts = list(token)
            while len(parts) > 2:
                pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
                if not pairs:
                    break
                i = min(pairs)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two adjacent tokens survive: no merge across their border comes before one that built them.

        The merges are undone from the last to the first.  Of equal scores, the leftmost merge goes first.
        """
        if len(right) > 1 and not self.last_merge(right):
            return False
        first_undone = (inf, 0)
        while left:
            across = self.score.get(left + right)
            if across is not None and (-across, 1) < first_undone:
                return False
            built_left = (-self.score[left], 0) if len(left) > 1 else (-inf, 0)
            built_right = (-self.score[right], 2) if len(right) > 1 else (-inf, 0)
            if len(left) == len(right) == 1:
                break
            if built_left > built_right:
                first_undone, left = built_left, self.last_merge(left)[1]
            else:
                first_undone, right = built_right, self.last_merge(right)[0]
        return True

    def step(self, state: State, char: str) -> tuple[int, State]:
        if char not in self.score:  # spelled out in bytes, and joined with nothing
            return len(char.encode()), self.start
        if char == SPACE and state.text[-1:] not in ("", SPACE):  # no entry holds a blank after a letter
            return self.start[char]
        for length, before, behind in state.open:
            token = state.text[len(state.text) - length :] + char
            if token in self.score and self.stay_apart(before, token):
                break
        change = behind + 1
        text, opened = state.text + char, []
        for length, before, behind in state.open:
            if text[len(text) - length - 1 :] in self.beginnings:
                opened.append((length + 1, before, behind - change))
        # Keep the last character even where no entry is open: it tells a word start.
        text = text[len(text) - max([1, *(x[0] for x in opened)]) :]
        return change, self.state(text, (*opened, (0, token, 0)))

    def run(self, state: State, text: str) -> tuple[int, State]:
        tokens = 0
        for char in text:
            change, state = state[char]
            tokens += change
        return tokens, state

    def run_words(self, text: str) -> int:
        """Tokens of text that begins and ends at word borders, where the machine is back at its start.

        A word seen before is one step: its path through the states is remembered with its tokens.
        """
        tokens, words = 0, self.words
        for word in WORD(text):
            known = words.get(word)
            if known is None:
                known = words[word] = self.run(self.start, word)[0]
            tokens += known
        return tokens

    def chunk_map(self, chunk: str) -> ChunkMap:
        letter = len(chunk) - len(chunk.lstrip(SPACE))
        cut = chunk.find(SPACE, letter)
        if cut < 0:
            return ChunkMap(chunk, 0, None)
        last = chunk.rfind(SPACE)
        last = len(chunk[:last].rstrip(SPACE))
        tokens, leave = self.run(self.start, chunk[last:])
        return ChunkMap(chunk[:cut], self.run_words(chunk[cut:last]) + tokens, leave)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two adjacent chunks; associative, so that chunks can be joined in any grouping."""
        if first.leave is None:
            if second.leave is None or first.head[-1:] == SPACE or second.head[:1] != SPACE:
                return ChunkMap(first.head + second.head, second.tokens, second.leave)
            tokens, _ = self.run(self.start, second.head)
            return ChunkMap(first.head, tokens + second.tokens, second.leave)
        tokens, leave = self.run(first.leave, second.head)
        return ChunkMap(first.head, first.tokens + tokens + second.tokens, second.leave or leave)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        if len(self.states) > MAX_STATES:
            self.reset()
        if len(self.words) > MAX_WORDS:
            self.words = {}
        text = self.model.normalize(text)
        if len(text) <= chunk_chars:
            return self.run_words(text)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:  # neighbours join in pairs, level by level
            pairs = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs) :]
        tokens, _ = self.run(self.start, maps[0].head)
        return tokens + maps[0].tokens


@lru_cache(maxsize=1)
def token_counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of each whole text; a NULL or empty text has none.

    ``model_file`` is a SentencePiece BPE model that every executor can open.
    Repeated texts count alike, and the row's other columns play no part.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(model_file)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
