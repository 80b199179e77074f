"""Sample distinct SentencePiece segmentations of a text, and decode them.

All ways to spell a text with vocabulary entries form a lattice.  Samples are
drawn without replacement, as if every path rang after an exponential time with
its probability as the rate: the first to ring are taken, and the time of the
first one left out gives the inclusion scores.

Where no path is likely, independent draws hardly ever repeat one.  They are taken
for all words of a text at once, and repeats are skipped.  Short texts need a
search: the clocks of a path's continuations are drawn so that the first of them
rings at the time already known, and the open path that rings first is extended.
"""

from __future__ import annotations

import re
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache
from math import exp, expm1, inf, log, log1p
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
CHARACTERS = 1 << 21  # more than there are code points
TEXTS = 512  # texts that share the lattices of their words

BATCH_IDS = 1_000_000  # ids that a worker holds before it hands them on

SAMPLES = "array<struct<ids:array<int>,log_prob:double,inclusion:double>>"


class Sample(NamedTuple):
    ids: list[int]
    log_prob: float
    inclusion: float  # probability of being drawn, given the time of the first path left out


class Drawn(NamedTuple):
    """Samples of one text, in the order in which they are drawn."""

    lengths: np.ndarray
    ids: np.ndarray  # of all samples, one after another
    log_probs: np.ndarray
    inclusions: np.ndarray

    def parts(self) -> list[Sample]:
        ids = np.split(self.ids, self.lengths.cumsum()[:-1])
        return [Sample(i.tolist(), p, q) for i, p, q in zip(ids, self.log_probs.tolist(), self.inclusions.tolist())]


class Lattices(NamedTuple):
    """Lattices of words: a node for each place in a word, and the options of all nodes one after another."""

    number: dict[str, int]
    first: np.ndarray  # first node of each word
    begin: np.ndarray  # first option of each node, which starts its likeliest path, and the end of the last
    likeliest: np.ndarray  # log-probability of each node's likeliest path to the end of the word
    upto: np.ndarray  # number of the node plus the probability of its options up to this one
    ids: np.ndarray  # or -1 - code point for a character that is spelled out in bytes
    following: np.ndarray  # next node, or -1 at the end of the word
    log_prob: np.ndarray  # among the options of the node
    path: np.ndarray  # ids of the likeliest paths of all words
    path_begin: np.ndarray
    path_length: np.ndarray


def gathered(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Ranges of ``values``, one after another."""
    end = length.cumsum()
    return values[np.repeat(begin - end + length, length) + np.arange(end[-1])]


def joined(steps: list[tuple[np.ndarray, np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Options that ``size`` walks took, walk by walk, from (walk, option) for each step; also where each begins, and its length."""
    length = np.bincount(np.concatenate([walk for walk, _ in steps]), minlength=size)
    begin = length.cumsum() - length
    options = np.empty(length.sum(), "int64")
    for number, (walk, option) in enumerate(steps):
        options[begin[walk] + number] = option
    return options, begin, length


class Sampler:
    """Draws segmentations; no vocabulary entry goes on after a word's end."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        entries = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not any(test(i) for test in special)}
        # The model ranks its entries; Zipf's law turns ranks into probabilities.
        ranked = sorted(entries, key=lambda p: (-model.get_score(entries[p]), p))
        total = log(sum(1 / r for r in range(2, len(ranked) + 2)))
        self.rare = -log(len(entries)) - total
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype="int32")
        spelled = [piece.replace(SPACE, " ").encode() for piece in map(model.id_to_piece, range(model.vocab_size()))]
        for byte, i in enumerate(self.bytes.tolist()):
            spelled[i] = bytes([byte])
        self.text = np.frombuffer(b"".join(spelled), "uint8")  # of all entries, one after another
        self.text_length = np.array([len(x) for x in spelled])
        self.text_begin = self.text_length.cumsum() - self.text_length
        # Beginnings of entries are numbered; each is reached from a shorter one by a character.
        numbers, steps = {"": 0}, {}
        for piece in ranked:
            for end in range(1, len(piece) + 1):
                steps[numbers[piece[: end - 1]] * CHARACTERS + ord(piece[end - 1])] = numbers.setdefault(piece[:end], len(numbers))
        self.steps = np.array(sorted(steps), dtype="int64")
        self.reached = np.array([steps[s] for s in self.steps.tolist()])
        self.entry = np.full(len(numbers), -1, dtype="int32")
        self.entry_log_prob = np.zeros(len(numbers))
        for rank, piece in enumerate(ranked, 2):
            self.entry[numbers[piece]] = entries[piece]
            self.entry_log_prob[numbers[piece]] = -log(rank) - total

    def lattices(self, words: list[str]) -> Lattices:
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype("int64")
        lengths = np.fromiter(map(len, words), "int64", len(words))
        ends = lengths.cumsum()
        left = np.repeat(ends, lengths) - np.arange(len(codes))  # characters up to the end of the word
        order = np.argsort(left, kind="stable")  # nodes are numbered from the ends of words
        node = np.empty(len(codes), "int64")
        node[order] = np.arange(len(codes))

        at, known, length, found = np.arange(len(codes)), np.zeros(len(codes), "int64"), 0, []
        while len(at):
            step = known * CHARACTERS + codes[at + length]
            place = np.minimum(self.steps.searchsorted(step), len(self.steps) - 1)
            on = np.flatnonzero(self.steps[place] == step)
            at, known, length = at[on], self.reached[place[on]], length + 1
            hit = np.flatnonzero(self.entry[known] >= 0)
            found.append((at[hit], np.full(len(hit), length), self.entry[known[hit]], self.entry_log_prob[known[hit]]))
            on = np.flatnonzero(left[at] > length)
            at, known = at[on], known[on]
        covered = np.zeros(len(codes), bool)
        for places, *_ in found:
            covered[places] = True
        bare = np.flatnonzero(~covered)
        found.append((bare, np.ones(len(bare), "int64"), (-1 - codes[bare]).astype("int32"), self.rare * n_bytes(codes[bare])))

        at, length, ids, log_prob = (np.concatenate(x) for x in zip(*found))
        by_node = np.argsort(node[at], kind="stable")
        at, length, ids, log_prob = at[by_node], length[by_node], ids[by_node], log_prob[by_node]
        following = np.where(left[at] > length, node[np.minimum(at + length, len(codes) - 1)], -1)
        begin = np.searchsorted(node[at], np.arange(len(codes) + 1))
        # Of everything that can follow, and of the likeliest path; the last is the end of a word.
        rest, likeliest = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1)
        options, of_node = np.diff(begin), node[at]
        path_prob, low = np.empty(len(at)), 0
        for high in np.bincount(left).cumsum()[1:].tolist():
            part, nodes = slice(begin[low], begin[high]), slice(low, high)
            starts, next_nodes = begin[nodes] - begin[low], following[part]
            value = log_prob[part] + rest[next_nodes]
            rest[nodes] = np.logaddexp.reduceat(value, starts)
            log_prob[part] = value = value - np.repeat(rest[nodes], options[nodes])
            path_prob[part] = value = value + likeliest[next_nodes]
            likeliest[nodes] = np.maximum.reduceat(value, starts)
            low = high
        best, start = np.flatnonzero(path_prob == likeliest[of_node])[::-1], begin[:-1].copy()
        start[of_node[best]] = best
        for values in (ids, following, log_prob):
            values[begin[:-1]], values[start] = values[start], values[begin[:-1]]
        upto = np.clip(np.exp(log_prob).cumsum(), of_node, of_node + 1)
        upto[begin[1:] - 1] = np.arange(1, len(codes) + 1)

        first = node[ends - lengths]
        word, at, steps = np.arange(len(words)), first, []
        while len(word):
            steps.append((word, begin[at]))
            at = following[begin[at]]
            word, at = word[at >= 0], at[at >= 0]
        path, *places = joined(steps, len(words))
        number = {w: i for i, w in enumerate(words)}
        return Lattices(number, first, begin, likeliest, upto, ids, following, log_prob, ids[path], *places)

    def sample(self, text: str | None, k: int, seed: int | str) -> list[Sample]:
        """Up to ``k`` distinct segmentations, in the order in which they are drawn."""
        return next(self.drawn([self.model.normalize(text or "")], [seed], k)).parts()

    def drawn(self, texts: list[str], seeds: list[int | str], k: int) -> Iterator[Drawn]:
        """Up to ``k`` distinct segmentations of each normalised text."""
        for start in range(0, len(texts), TEXTS):
            split = [WORD(text) for text in texts[start : start + TEXTS]]
            words = list(dict.fromkeys(word for part in split for word in part))
            lattices = self.lattices(words) if words else None
            for part, seed in zip(split, seeds[start:]):
                if not part:
                    yield Drawn(np.zeros(1, "int64"), np.zeros(0, "int32"), np.zeros(1), np.ones(1))
                    continue
                numbers = np.fromiter(map(lattices.number.__getitem__, part), "int64", len(part))
                # No path is likelier than this, so that k of them have at most half of the probability.
                rare = lattices.likeliest[lattices.first[numbers]].sum() < -log(2 * k)
                yield self.spelled((independent if rare else search)(lattices, numbers, k, seed))

    def spelled(self, drawn: Drawn) -> Drawn:
        """With the bytes of characters that the vocabulary lacks."""
        ids = drawn.ids
        if ids.min() >= 0:
            return drawn
        missing = ids < 0
        codes, count = -1 - ids[missing], np.ones(len(ids), "int64")
        count[missing] = n_bytes(codes)
        out = np.repeat(ids, count)
        out[out < 0] = self.bytes[np.frombuffer("".join(map(chr, codes.tolist())).encode(), "uint8")]
        return drawn._replace(ids=out, lengths=np.add.reduceat(count, drawn.lengths.cumsum() - drawn.lengths))

    def decoded(self, drawn: Drawn) -> list[bytes]:
        """Text of each sample in UTF-8, without the blank that normalising puts first."""
        if not len(drawn.ids):
            return [b""]
        length = self.text_length[drawn.ids]
        text = gathered(self.text, self.text_begin[drawn.ids], length).tobytes()
        ends = np.add.reduceat(length, drawn.lengths.cumsum() - drawn.lengths).cumsum().tolist()
        return [text[a:b].removeprefix(b" ") for a, b in zip([0, *ends], ends)]


def n_bytes(codes: np.ndarray) -> np.ndarray:
    """Length of code points in UTF-8."""
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


def paths(lattices: Lattices, numbers: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``k`` independent paths through these words: lengths, ids and log-probabilities.

    Most words take their likeliest path, which is known.  The others leave it at
    some node, and are free after that.
    """
    first = np.tile(lattices.first[numbers], k)
    begin, length = np.tile(lattices.path_begin[numbers], k), np.tile(lattices.path_length[numbers], k)
    log_prob = lattices.likeliest[first]
    others = np.flatnonzero(random.random(len(first)) >= np.exp(log_prob))
    ids = lattices.path
    if len(others):
        walk, node, steps = np.arange(len(others)), first[others], []
        barred = np.exp(log_prob[others])  # probability of the likeliest path from here, if it may not be taken
        while len(walk):
            option = lattices.upto.searchsorted(node + barred + (1 - barred) * random.random(len(walk)), "right")
            option = np.minimum(option, lattices.begin[node + 1] - 1)
            steps.append((walk, option))
            following = lattices.following[option]
            barred = np.where((option == lattices.begin[node]) & (barred > 0), np.exp(lattices.likeliest[following]), 0.0)
            on = np.flatnonzero(following >= 0)
            walk, node, barred = walk[on], following[on], barred[on]
        taken, start, length[others] = joined(steps, len(others))
        log_prob[others] = np.add.reduceat(lattices.log_prob[taken], start)
        begin[others] = len(ids) + start
        ids = np.concatenate([ids, lattices.ids[taken]])
    return length.reshape(k, -1).sum(axis=1), gathered(ids, begin, length), log_prob.reshape(k, -1).sum(axis=1)


def independent(lattices: Lattices, numbers: np.ndarray, k: int, seed: int | str) -> Drawn:
    """``k`` distinct paths through these words, by drawing until there are enough."""
    random = np.random.default_rng(list(str(seed).encode()))
    found: dict[bytes, tuple[np.ndarray, float]] = {}
    while len(found) < k:
        lengths, ids, log_probs = paths(lattices, numbers, k, random)
        for path, log_prob in zip(np.split(ids, lengths.cumsum()[:-1]), log_probs.tolist()):
            if len(found) < k:
                found.setdefault(path.tobytes(), (path, log_prob))
    drawn, log_probs = zip(*found.values())
    probs = np.exp(log_probs)
    # Each path taken stops ringing, so that the next one takes longer.
    left_out = (random.exponential(size=k + 1) / (1 - np.cumsum([0.0, *probs]))).sum()
    return Drawn(np.array([len(x) for x in drawn]), np.concatenate(drawn), np.array(log_probs), -np.expm1(-probs * left_out))


def search(lattices: Lattices, numbers: np.ndarray, k: int, seed: int | str) -> Drawn:
    """Up to ``k`` distinct paths through these words, by falling perturbed value.

    The perturbed value of a path is minus the logarithm of the time at which it rings.
    """
    random, nodes = Random(seed).random, lattices.first[numbers].tolist()
    found: list[tuple] = []
    # Open paths by perturbed value: (value, order, log-probability, word, node, ids so far as a linked list).
    open_paths = [(-log(-log(random() or 1e-300)), 0, 0.0, 0, -1, None)]
    order = 0
    while open_paths and len(found) < k:
        value, _, log_prob, word, node, path = open_paths.pop()
        while node >= 0 or word < len(nodes):
            if node < 0:
                node, word = nodes[word], word + 1
            part = slice(lattices.begin[node], lattices.begin[node + 1])
            options = list(zip(*(x[part].tolist() for x in (lattices.log_prob, lattices.ids, lattices.following))))
            best = 0
            if len(options) > 1:
                noisy = [log_prob + p - log(-log(random() or 1e-300)) for p, _, _ in options]
                top = max(noisy)
                best = noisy.index(top)
                for i, (p, piece, following) in enumerate(options):
                    if i != best:
                        # The draw, moved so that the highest of all is ``value``.
                        gap = value - noisy[i] + log1p(-min(exp(noisy[i] - top), 1 - 1e-16))
                        moved = value - max(0.0, gap) - log1p(exp(-abs(gap)))
                        if len(open_paths) <= k - len(found) or moved > open_paths[0][0]:
                            order += 1
                            insort(open_paths, (moved, order, log_prob + p, word, following, (path, piece)))
                            if len(open_paths) > k - len(found) + 1:
                                del open_paths[0]
            p, piece, node = options[best]
            log_prob, path = log_prob + p, (path, piece)
        found.append((log_prob, path))
    border = open_paths[-1][0] if open_paths else -inf
    ids, log_probs = [linked(path) for _, path in found], [p for p, _ in found]
    inclusions = [-expm1(-exp(min(p - border, 700.0))) for p in log_probs]
    return Drawn(np.array([len(i) for i in ids]), np.concatenate(ids), np.array(log_probs), np.array(inclusions))


def linked(path: tuple | None) -> np.ndarray:
    ids = []
    while path:
        path, i = path
        ids.append(i)
    return np.array(ids[::-1], dtype="int32")


@lru_cache(maxsize=1)
def sampler(model_file: str) -> Sampler:
    return Sampler(model_file)


def sampled_segmentations(text: Column, key: Column, model_file: str, k: int) -> Column:
    """Up to ``k`` distinct segmentations of each whole text, the same whenever ``key`` is the same.

    Fewer come back only where a text has fewer.  A NULL or empty text has one,
    without ids.  Rows with equal text and key get equal samples.
    """

    @F.pandas_udf(SAMPLES)
    def draw(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = sampler(model_file)
        for texts, keys in batches:
            normal = [model.model.normalize(t or "") for t in texts]
            yield pd.Series([[s._asdict() for s in drawn.parts()] for drawn in model.drawn(normal, [str(key) for key in keys], k)], dtype=object)

    return draw(text, key.cast("string"))


def decoded(ids: Column, model_file: str) -> Column:
    """Text that an array of ids spells; NULL stays NULL."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sampler(model_file).model
        for lists in batches:
            yield pd.Series([None if x is None else model.decode([int(i) for i in x]) for x in lists], dtype=object)

    return decode(ids)


def segmented(docs: DataFrame, model_file: str, k: int) -> DataFrame:
    """Up to ``k`` distinct segmentations of every whole text (doc_id, text), each decoded again.

    Returns doc_id, sample, ids, log_prob, inclusion and reads_back, which tells
    whether the ids decode to the normalised text.  Samples depend on doc_id as
    they do on the key of ``sampled_segmentations``.  Results leave a worker in
    small batches, so that long texts do not pile up.
    """
    schema = "doc_id long, sample int, ids array<int>, log_prob double, inclusion double, reads_back boolean"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawing = sampler(model_file)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            doc_ids, drawn, read = zip(*found)
            lengths, ids, log_probs, inclusions = (np.concatenate(x) for x in zip(*drawn))
            columns = [
                pa.array([d for d, r in zip(doc_ids, read) for _ in r], "int64"),
                pa.array([n for r in read for n in range(len(r))], "int32"),
                pa.ListArray.from_arrays(np.concatenate([[0], lengths.cumsum()]).astype("int32"), ids),
                pa.array(log_probs),
                pa.array(inclusions),
                pa.array([x for r in read for x in r], "bool"),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        found, held = [], 0
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                doc_ids, texts = (batch[c].slice(start, TEXTS).to_pylist() for c in ("doc_id", "text"))
                normal = [drawing.model.normalize(text or "") for text in texts]
                for doc_id, text, drawn in zip(doc_ids, normal, drawing.drawn(normal, [str(d) for d in doc_ids], k)):
                    plain = text.replace(SPACE, " ").removeprefix(" ").encode()
                    found.append((doc_id, drawn, [t == plain for t in drawing.decoded(drawn)]))
                    held += len(drawn.ids)
                    if held >= BATCH_IDS:
                        yield rows(found)
                        found, held = [], 0
        if found:
            yield rows(found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
