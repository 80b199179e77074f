"""Byte-level BPE encoding by guess and check, and decoding.

The encoding of a word is the only sequence of tokens in which no two
neighbours would have merged otherwise.  So each new word first gets the
longest vocabulary entries from left to right.  One vectorised check then
covers all adjacent pairs of all new words, and only words with a pair that
fails are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level tokenizers split a text into words: contractions, then letters,
# digits or signs with one blank before them, then white space.
SPACE = r"\p{White_Space}"
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?!\P{{White_Space}})|{SPACE}+"
)
WORD_BORDER = regex.compile(rf"(?<=\P{{White_Space}})(?={SPACE})")

BLOCK_CHARS = 1 << 18  # text whose words are in memory at once
MAX_KNOWN_CHARS = 1 << 21  # a worker forgets its words beyond this size
NEVER = np.iinfo(np.int64).max
NO_MERGE = (NEVER, 0)
LONG_WORD = 50  # bytes from which on a queue of merges pays
WORD_END = "\u0100"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else one from U+0100 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        letters, vocabulary = byte_letters(), stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.spelling = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in special}
        self.spelling |= {i: token.encode() for token, i in special.items()}
        self.special = special
        self.at_special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or "(?!)")

        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in stored["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.size = max(self.spelling) + 1
        # How each token is built: the rank of its merge (-1 for a single byte) and the two halves.
        self.rank, self.left, self.right = np.full(self.size, -1), np.arange(self.size), np.arange(self.size)
        for (a, b), (rank, token) in self.merges.items():
            self.rank[token], self.left[token], self.right[token] = rank, a, b
        keys = np.array([a * self.size + b for a, b in self.merges], dtype="int64")
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        built = np.flatnonzero(self.rank >= 0)
        if len(built) != len(merges) or (np.maximum(self.rank[self.left], self.rank[self.right])[built] >= self.rank[built]).any():
            raise ValueError(f"{tokenizer_file}: every merge must make a token of its own, after those of its parts")

        # The rules never reach a token whose halves would have merged otherwise before.
        reached = self.stay_apart(self.left[built], self.right[built], self.rank[built])
        lost = set(built[~reached].tolist()) | set(special.values())
        self.token = {spelling: i for i, spelling in self.spelling.items() if i not in lost}
        self.matcher = ahocorasick.Automaton()
        for spelling, i in self.token.items():
            self.matcher.add_word(spelling.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.words: dict[str, bytes] = {}  # each word's ids as 32-bit numbers
        self.known_chars = 0

    def stay_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether adjacent tokens stay apart, up to the merge of rank ``until``.

        Undoes the merges of both tokens from the last to the first.  The parts
        at the border would have merged if their own merge came before those
        that used them up.  Of equal merges, the leftmost comes first.
        """
        apart = np.ones(len(left), dtype=bool)
        pair = np.arange(len(left))
        left_used = right_used = np.broadcast_to(until, len(left)).astype("int64")
        while len(pair):
            keys = left * self.size + right
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            merged = (across < left_used) & (across <= right_used) & (across < until)
            apart[pair[merged]] = False
            left_rank, right_rank = self.rank[left], self.rank[right]
            undo_left = left_rank > right_rank
            left_used = np.where(undo_left, left_rank, left_used)
            right_used = np.where(undo_left, right_used, right_rank)
            more = ~merged & (np.maximum(left_rank, right_rank) >= 0)
            left, right = np.where(undo_left, self.right[left], left)[more], np.where(undo_left, right, self.left[right])[more]
            pair, left_used, right_used = pair[more], left_used[more], right_used[more]
            until = until[more] if isinstance(until, np.ndarray) else until
        return apart

    def merged(self, word: bytes) -> list[int]:
        """Tokens by the merge rules themselves: always the earliest merge, of equal ones the leftmost."""
        tokens = [self.token[word[i : i + 1]] for i in range(len(word))]
        if len(word) > LONG_WORD:
            return self.merged_in_queue(tokens)
        merges = [self.merges.get(pair, NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while merges and (first := min(merges)) is not NO_MERGE:
            at, token = merges.index(first), first[1]
            tokens[at : at + 2] = [token]
            del merges[at]
            if at:
                merges[at - 1] = self.merges.get((tokens[at - 1], token), NO_MERGE)
            if at < len(merges):
                merges[at] = self.merges.get((token, tokens[at + 1]), NO_MERGE)
        return tokens

    def merged_in_queue(self, tokens: list[int]) -> list[int]:
        """The same for a long word, with its possible merges in a queue."""
        after, before = [*range(1, len(tokens)), -1], [-1, *range(len(tokens) - 1)]
        open_merges: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (merge := self.merges.get((tokens[i], tokens[j]))):
                heapq.heappush(open_merges, (merge[0], i, tokens[i], tokens[j]))

        for i, j in enumerate(after):
            offer(i, j)
        while open_merges:
            _, i, left, right = heapq.heappop(open_merges)
            j = after[i]
            if tokens[i] != left or j < 0 or tokens[j] != right:
                continue  # a part has merged otherwise since
            tokens[i], tokens[j] = self.merges[left, right][1], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [token for token in tokens if token >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before."""
        if not words:
            return
        spelled = [word.encode() for word in words]
        # One search over all words, which a letter that stands for no byte sets apart.
        matches = list(self.matcher.iter_long(WORD_END.join([word.decode("latin-1") for word in spelled])))
        end, tokens = np.array(matches, dtype="int64").T
        border = np.searchsorted(end, np.cumsum([len(word) + 1 for word in spelled]) - 1)
        inside = np.setdiff1d(np.arange(len(tokens) - 1), border - 1)
        apart = self.stay_apart(tokens[inside], tokens[inside + 1])
        ids, border = tokens.astype("int32").tobytes(), [0, *border.tolist()]
        guesses = [ids[4 * a : 4 * b] for a, b in zip(border, border[1:])]
        for i in np.unique(np.searchsorted(border, inside[~apart], side="right") - 1).tolist():
            guesses[i] = array("i", self.merged(spelled[i])).tobytes()
        self.words.update(zip(words, guesses))
        self.known_chars += sum(map(len, spelled))

    def pieces(self, text: str) -> Iterator[str]:
        """The text in pieces of bounded size, cut only at word borders and around special tokens."""
        at = 0
        for found in chain(self.at_special.finditer(text), [None]):
            end = found.start() if found else len(text)
            while at < end:
                border = WORD_BORDER.search(text, at + BLOCK_CHARS, end) if end - at > BLOCK_CHARS else None
                cut = border.start() if border else end
                yield text[at:cut]
                at = cut
            if found:
                yield found.group()
                at = found.end()

    def encode_block(self, pieces: list[str]) -> list[np.ndarray]:
        if self.known_chars > MAX_KNOWN_CHARS:
            self.words, self.known_chars = {}, 0
        self.words.update({token: array("i", [i]).tobytes() for token, i in self.special.items()})
        split = [[piece] if piece in self.special else WORD.findall(piece) for piece in pieces]
        self.learn(list(set(chain.from_iterable(split)).difference(self.words)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="int32") for words in split]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order; only the words of one block are in memory at once."""
        parts: list[np.ndarray] = []  # of the text whose end is not reached
        block: list[str] = []
        ends: list[int] = []  # pieces in the block up to the end of each text
        chars = 0

        def finish() -> Iterator[np.ndarray]:
            ids, start = self.encode_block(block), 0
            for end in ends:
                yield np.concatenate([*parts, *ids[start:end], np.empty(0, "int32")], dtype="int32")
                parts.clear()
                start = end
            parts.extend(ids[start:])
            block.clear()
            ends.clear()

        for text in texts:
            for piece in self.pieces(text or ""):
                block.append(piece)
                chars += len(piece)
                if chars >= BLOCK_CHARS:
                    yield from finish()
                    chars = 0
            ends.append(len(block))
        yield from finish()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids; unknown ids say nothing, and bytes that form no character become U+FFFD."""
        return b"".join([self.spelling.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(tokenizer_file: str) -> BytePairs:
    return BytePairs(tokenizer_file)


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype="int32")
    return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, "int32")], dtype="int32"))


def encoded(text: Column, tokenizer_file: str) -> Column:
    """Token ids of each whole text, as an array; a NULL or empty text has none.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer that every
    executor can open.  Its special tokens count as such inside a text too.
    Repeated texts get equal ids, and the row's other columns play no part.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = byte_pairs(tokenizer_file)
        for texts in batches:
            yield id_lists(list(tokenizer.encode(text.as_py() for text in texts)))

    return encode(text)


def decoded(ids: Column, tokenizer_file: str) -> Column:
    """Text of each array of token ids, special tokens included; NULL for NULL."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = byte_pairs(tokenizer_file)
        for rows in batches:
            yield pa.array([None if ids.as_py() is None else tokenizer.decode(ids.as_py()) for ids in rows], pa.string())

    return decode(ids)


def round_trip(text: Column, tokenizer_file: str) -> Column:
    """Token ids of each whole text and the text that they decode to, as a struct of ids and text.

    Equals ``encoded`` and ``decoded`` of it, in one pass.
    """

    @F.arrow_udf("ids array<int>, text string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = byte_pairs(tokenizer_file)
        for texts in batches:
            ids = list(tokenizer.encode(text.as_py() for text in texts))
            back = pa.array((tokenizer.decode(row.tolist()) for row in ids), pa.string(), size=len(ids))
            yield pa.StructArray.from_arrays([id_lists(ids), back], ["ids", "text"])

    return there_and_back(text)
