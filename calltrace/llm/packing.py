"""Pack documents into training sequences beside lexically related ones.

Whole windows of long documents are sequences of their own.  What remains of
each document is compared with the remainders of the whole corpus by BM25, and
linked to the best match.  Linked remainders are then brought together, block
by block.  In a block, a seed opens a sequence, its rarest terms are looked up
in the block's index, and the neighbours not used yet fill the window, best
first.  The neighbour that no longer fits is cut, so that sequences are full;
what is left over at the end of a block goes on to the next.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrace.llm import models
from calltrace.llm.components import components, shared_folder

WINDOW = 2048
END_ID = 1
BLOCK_DOCS = 1024  # remainders that are packed together; linked ones stay together up to four times as many
INDEX_DOCS = 8192  # remainders in one index of the search for best matches
SEARCHED = 250_000  # remainders whose terms are sent to all tasks at once
QUERY_TERMS = 32
K1, B = 1.2, 0.75
MAX_WORDS = 400_000  # a worker remembers this many words, the first that it meets
LETTERS = "".join(c for c in map(chr, [*range(ord("a"), ord("z") + 1), *range(0xE0, 0xFF)]) if c.isalpha())
PLAIN_WORD = re.compile(f"([{LETTERS}{LETTERS.upper().replace('SS', '')}]+)([.,]?)").fullmatch

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Corpus(NamedTuple):
    """What BM25 has to know of all pieces."""

    idf: np.ndarray
    mean_length: float


def corpus_of(holding: np.ndarray, n_pieces: int, n_ids: int) -> Corpus:
    """``holding`` has the number of pieces with each term."""
    return Corpus(np.log1p((n_pieces - holding + 0.5) / (holding + 0.5)), n_ids / max(1, n_pieces))


def query_terms(terms: np.ndarray, corpus: Corpus) -> np.ndarray:
    """The rarest of the distinct terms of a piece."""
    return terms[np.argsort(-corpus.idf[terms], kind="stable")[:QUERY_TERMS]]


class WordTokenizer:
    """Token ids of texts for a tokenizer whose tokens never cross a blank, by remembering words."""

    def __init__(self, file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.known: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        # What the model gets for each letter, if words are lower-cased and cut only before full stops and commas.
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.spelled: dict[int, str] = {}
        if normalizer and splitter:
            spelled = {c: "".join(part for part, _ in splitter.pre_tokenize_str(c)) for c in LETTERS}
            upper = LETTERS.upper().replace("SS", "")
            if all(
                normalizer.normalize_str(upper + LETTERS + mark) == upper.lower() + LETTERS + mark
                and [part for part, _ in splitter.pre_tokenize_str(LETTERS + mark)] == ["".join(spelled.values()), mark]
                for mark in ".,"
            ):
                self.spelled = {ord(c): x for c, x in spelled.items()}

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words; the model alone encodes plain ones, which takes far less time."""
        known, others = self.known, []
        for word in words:
            if not (self.spelled and (match := PLAIN_WORD(word))):
                others.append(word)
                continue
            letters, mark = match.groups()
            coded = b""
            for part in (letters.lower(), mark):
                if part and part not in known:
                    known[part] = np.array([token.id for token in self.model.tokenize(part if part.isascii() else part.translate(self.spelled))], dtype="<u4").tobytes()
                coded += known[part] if part else b""
            known[word] = coded
        for word, found in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False)):
            known[word] = np.array(found.ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """Ids of each text, then ``end_id``."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*split).difference(self.known))
        end = np.array([end_id], dtype="<u4").tobytes()
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)) + end, dtype="<u4") for words in split]
        while len(self.known) > MAX_WORDS:
            self.known.popitem()
        return ids


class Index:
    """BM25 index over some pieces; without ``corpus`` they count as the whole corpus."""

    def __init__(self, pieces: list[Piece], corpus: Corpus | None = None) -> None:
        terms, docs, counts = [], [], []
        for number, piece in enumerate(pieces):
            found, times = np.unique(piece.ids, return_counts=True)
            terms.append(found)
            counts.append(times.astype("float32"))
            docs.append(np.full(len(found), number))
        self.own_terms = terms
        term, self.docs, count = np.concatenate(terms), np.concatenate(docs), np.concatenate(counts)
        order = np.argsort(term, kind="stable")
        term, self.docs, count = term[order], self.docs[order], count[order]
        lengths = np.array([len(p.ids) for p in pieces])
        self.corpus = corpus = corpus or corpus_of(np.bincount(term), len(pieces), lengths.sum())
        self.first = np.searchsorted(term, np.arange(len(corpus.idf) + 1, dtype=term.dtype)).tolist()
        norm = K1 * (1 - B + B * lengths / corpus.mean_length)
        self.weights = corpus.idf[term] * count * (K1 + 1) / (count + norm[self.docs])
        self.size = len(pieces)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Score of every piece for the terms."""
        entries = [slice(self.first[t], self.first[t + 1]) for t in terms.tolist()]
        docs, weights = (np.concatenate([x[e] for e in entries]) for x in (self.docs, self.weights))
        return np.bincount(docs, weights, minlength=self.size)

    def ranked(self, seed: int) -> np.ndarray:
        """Pieces by falling score for the seed's rarest terms; the order of equals is fixed."""
        return np.argsort(-self.scores(query_terms(self.own_terms[seed], self.corpus)), kind="stable")


def pack_block(pieces: list[Piece], window: int, corpus: Corpus | None = None) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences, and the pieces left over, which are shorter than a window together."""
    left: dict[int, Piece] = dict(enumerate(pieces))
    total = sum(len(p.ids) for p in pieces)
    sequences = []
    index = Index(pieces, corpus) if total >= window else None
    while total >= window:
        seed = next(iter(left))
        sequence, room = [], window
        for number in (seed, *index.ranked(seed).tolist()):
            piece = left.pop(number, None)
            if piece is None:
                continue
            sequence.append(piece._replace(ids=piece.ids[:room]))
            if len(piece.ids) > room:
                left[number] = piece._replace(start=piece.start + room, ids=piece.ids[room:])
            room -= len(sequence[-1].ids)
            if not room:
                break
        sequences.append(sequence)
        total -= window
    return sequences, list(left.values())


def ids_of(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype="<u4")


def cut(docs: DataFrame, tokenizer_file: str, window: int, end_id: int) -> DataFrame:
    """Whole windows of each document, and its remainder, which alone keeps its ids; ``piece`` numbers them."""
    schema = "piece long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = models.held(WordTokenizer, tokenizer_file).encode
        piece = TaskContext.get().partitionId() << 40
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_DOCS):
                part, out = batch.iloc[begin : begin + BLOCK_DOCS], []
                for doc_id, ids in zip(part["doc_id"], encode([t or "" for t in part["text"]], end_id)):
                    for at in range(0, len(ids), window):
                        held = ids[at : at + window].tobytes()
                        length = len(held) // 4
                        out.append((piece, None if pd.isna(doc_id) else int(doc_id), at, length, crc32(held), len(ids), held if length < window else None))
                        piece += 1
                yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, schema)


def statistics(rest: DataFrame) -> tuple[Corpus, int]:
    """Term weights over all remainders, and their number; one row per vocabulary entry reaches the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, pieces, total = np.zeros(0, dtype="int64"), 0, 0
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_DOCS):
                part = [ids_of(x) for x in batch["ids"].iloc[begin : begin + BLOCK_DOCS]]
                found = np.bincount(np.concatenate([np.unique(x) for x in part]))
                holding = np.pad(holding, (0, max(0, len(found) - len(holding))))
                holding[: len(found)] += found
                pieces, total = pieces + len(part), total + sum(map(len, part))
        terms = np.flatnonzero(holding)
        yield pd.DataFrame({"term": [-2, -1, *terms], "n": [pieces, total, *holding[terms]]})

    rows = rest.select("ids").mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r["term"]: r["n"] for r in rows}
    pieces, total = found.pop(-2, 0), found.pop(-1, 0)
    holding = np.zeros(max(found, default=-1) + 1)
    holding[list(found)] = list(found.values())
    return corpus_of(holding, pieces, total), pieces


def best_matches(rest: DataFrame, corpus: Corpus, pieces: int) -> DataFrame:
    """Each remainder (a) with the one of the whole corpus (b) that scores highest for its rarest terms.

    Every remainder is compared with all that share a term, so the work grows
    with the square of their number.  A remainder without any match is left out.
    """
    context = rest.sparkSession.sparkContext
    tasks = -(-pieces // (INDEX_DOCS * context.defaultParallelism)) * context.defaultParallelism
    passes = -(-pieces // SEARCHED)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [query_terms(np.unique(ids_of(x)), corpus).astype("<u4").tobytes() for x in batch["ids"]]
            yield pd.DataFrame({"piece": batch["piece"], "terms": terms})

    def matches(number: int) -> DataFrame:
        asked = rest.where(F.pmod(F.xxhash64("piece"), F.lit(passes)) == number).select("piece", "ids")
        rows = asked.mapInPandas(rarest, "piece long, terms binary").toPandas()
        lengths = rows["terms"].map(len).to_numpy(dtype="int64") // 4
        sent = context.broadcast((rows["piece"].to_numpy(), np.frombuffer(b"".join(rows["terms"]), dtype="<u4"), np.concatenate([[0], lengths.cumsum()])))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def found(numbers: list[int], held: list[Piece]) -> pd.DataFrame:
                index, at = Index(held, corpus), {n: i for i, n in enumerate(numbers)}
                pieces, terms, places = sent.value
                bounds, best, score = places.tolist(), np.zeros(len(pieces), "int64"), np.zeros(len(pieces))
                for number, piece in enumerate(pieces.tolist()):
                    scores = index.scores(terms[bounds[number] : bounds[number + 1]])
                    if piece in at:
                        scores[at[piece]] = 0
                    best[number] = scores.argmax()
                    score[number] = scores[best[number]]
                found = pd.DataFrame({"a": pieces, "b": np.array(numbers)[best], "score": score})
                return found[found["score"] > 0]

            models.drop()
            numbers, held = [], []
            for batch in batches:
                for piece, ids in zip(batch["piece"], batch["ids"]):
                    numbers.append(int(piece))
                    held.append(Piece(None, 0, ids_of(ids), 0))
                    if len(held) == INDEX_DOCS:
                        yield found(numbers, held)
                        numbers, held = [], []
            if held:
                yield found(numbers, held)

        return rest.select("piece", "ids").coalesce(max(1, tasks)).mapInPandas(search, "a long, b long, score double")

    every = matches(0)
    for number in range(1, passes):
        every = every.union(matches(number))
    best = every.groupBy("a").agg(F.max(F.struct("score", (-F.col("b")).alias("b"))).alias("best"))
    return best.select("a", (-F.col("best.b")).alias("b"))


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their place in a sequence.

    Each document is its token ids and ``end_id``; a NULL or empty text is
    ``end_id`` alone.  Every id lies in exactly one piece.  Returns doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id and offset.  Only the last
    sequence of a task can be shorter than ``window``.  Repeated rows are packed
    as documents of their own.  The pieces are stored in the shared folder, so
    that texts are tokenized once.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/pieces-{uuid.uuid4().hex}"
    cut(docs, tokenizer_file, window, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    rest = pieces.where("ids is not null")
    corpus, number = statistics(rest)
    whole = pieces.where("ids is null").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("piece") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    if not number:
        return whole

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence_id = (TaskContext.get().partitionId() << 41) + 1  # whole windows have the even numbers
        waiting: list[Piece] = []
        last = None

        def rows(sequences: list[list[Piece]]) -> pd.DataFrame:
            nonlocal sequence_id
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    out.append((p.doc_id, p.start, len(p.ids), crc32(p.ids.tobytes()), p.doc_tokens, sequence_id, offset))
                    offset += len(p.ids)
                sequence_id += 2
            table = pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")], dtype=object)
            return table.astype({c: "int64" for c in table.columns[1:]}).astype({"doc_id": "Int64"})

        for batch in batches:
            for group, doc_id, start, ids, doc_tokens in batch.itertuples(index=False):
                if len(waiting) >= (BLOCK_DOCS if group != last else 4 * BLOCK_DOCS):
                    sequences, waiting = pack_block(waiting, window, corpus)
                    yield rows(sequences)
                last = group
                waiting.append(Piece(None if pd.isna(doc_id) else int(doc_id), start, ids_of(ids), doc_tokens))
        if waiting:
            sequences, waiting = pack_block(waiting, window, corpus)
            yield rows(sequences + [waiting] * bool(waiting))

    groups = components(best_matches(rest, corpus, number)).select(F.col("node").alias("piece"), "root")
    together = rest.join(groups, "piece", "left").withColumn("root", F.coalesce("root", "piece"))
    near = together.repartitionByRange("root", "piece").sortWithinPartitions("root", "piece")
    return whole.union(near.select("root", "doc_id", "start", "ids", "doc_tokens").mapInPandas(run, PIECES))
