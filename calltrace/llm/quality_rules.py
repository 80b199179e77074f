"""Keep documents that read more like trusted text than like the corpus at large.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one of trusted documents and one of the whole
corpus, give each bucket a log-likelihood ratio.  A document's score is the
mean ratio of its n-grams, so long and short texts compare, and one threshold
decides on every document.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 16_384  # bounds the ratio table, whatever the corpus
TRUSTED_SAMPLE = 20_000  # trusted documents that the target distribution is fitted on
MIN_SCORE = -0.1  # mean log-likelihood ratio per n-gram
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5

BLANKS = r"[\x20\x09-\x0D]+"
NO_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"


def hashed_words(text: Column) -> Column:
    """Hash of each word, in order; all n-grams are built from these."""
    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")
    return F.transform(tokens, lambda word: F.xxhash64(word))


def bucket(*hashes: Column) -> Column:
    return F.pmod(reduce(lambda first, second: F.shiftleft(first, 1).bitwiseXOR(second), hashes), F.lit(BUCKETS)).cast("int")


def n_gram_buckets(words: Column) -> Column:
    """Buckets of all words and of all pairs of neighbouring words."""
    first = F.slice(words, 1, F.size(words) - F.when(F.size(words) > 0, 1).otherwise(0))
    pairs = F.zip_with(first, F.slice(words, 2, F.size(words)), lambda one, other: bucket(one, other))
    return F.concat(F.transform(words, lambda word: bucket(word)), F.filter(pairs, lambda pair: pair.isNotNull()))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each bucket, trusted text against all of ``docs``; zero without trusted text.

    ``docs`` has doc_id and text.  ``trusted`` has the doc_id of documents known
    to be good; the first ``TRUSTED_SAMPLE`` of them in hash order are used, so
    that their ids can be sent to every task.  Every document counts towards the
    corpus.  Only one row per bucket reaches the driver.
    """
    sample = trusted.select("doc_id").where("doc_id is not null").distinct()
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_SAMPLE).withColumn("trusted", F.lit(1))
    words = F.split(F.coalesce("text", F.lit("")), BLANKS)
    # One row per word with the word after it: such rows stay inside generated code, which counts them far faster.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select(words.alias("words"), "trusted")
    pairs = texts.select(F.inline(F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("after"))), "trusted").where("words != ''")
    hashed = pairs.select(F.xxhash64("words").alias("word"), F.when(F.col("after") != "", F.xxhash64("after")).alias("after"), "trusted")
    both = F.array(bucket(F.col("word")), bucket(F.col("word"), F.col("after")))
    grams = hashed.select(F.explode(both).alias("bucket"), "trusted").where("bucket is not null")
    counts = {r["bucket"]: r for r in grams.groupBy("bucket").agg(F.count("*").alias("all"), F.count("trusted").alias("trusted")).collect()}
    share = sum(r["trusted"] for r in counts.values()) / max(1, sum(r["all"] for r in counts.values()))
    # One more of each keeps rare n-grams near zero, whatever the sizes of the two corpora.
    return [log((counts[b]["trusted"] + 1) / (counts[b]["all"] * share + 1)) if b in counts else 0.0 for b in range(BUCKETS)]


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur more than once."""

    def marked(windows: Column) -> Column:
        """Positions of words in windows that equal a neighbour; ``windows`` is sorted by (hash, at)."""
        again = F.filter(
            windows,
            lambda w, i: F.get(windows, i - 1)["hash"].eqNullSafe(w["hash"]) | F.get(windows, i + 1)["hash"].eqNullSafe(w["hash"]),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    def counted(hashes: Column) -> Column:
        """Most texts repeat no window at all; only the others are sorted."""
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.sort_array(placed), marked)).otherwise(0)

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), counted)


def measures(text: Column, ratios: list[float], min_score: float) -> Column:
    """All measures of a text and its verdict, as one struct."""
    text = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_BLANK))

    def of_words(words: Column) -> Column:
        total = F.aggregate(n_gram_buckets(words), F.lit(0.0), lambda so_far, b: so_far + F.get(table, b))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            (total / F.greatest(2 * F.size(words) - 1, F.lit(1))).alias("score"),
        )

    def with_verdict(found: Column) -> Column:
        failed = (found["n_words"] < MIN_WORDS) | (found["n_repeat_words"] > MAX_REPEAT_SHARE * found["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
        kept = ~failed & (found["score"] >= min_score)
        return F.struct(*[found[name].alias(name) for name in names], failed.alias("base_failed"), kept.alias("kept"))

    return let(let(hashed_words(text), of_words), with_verdict)


def judge(docs: DataFrame, ratios: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns the input's columns in the struct ``doc``, so that none can clash,
    and the struct ``found`` with n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, score, base_failed and kept.  A NULL text counts as empty:
    it has no words and fails.  Repeated rows get equal verdicts.
    """
    return docs.select(F.struct("*").alias("doc"), measures(F.col("text"), ratios, min_score).alias("found"))
