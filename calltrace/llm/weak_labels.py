"""Score documents with a classifier trained on heuristics instead of labels.

Several heuristics vote on each document; each may be wrong or abstain.
Expectation-maximisation estimates how often each one is right from where they
agree, and gives every combination of votes a probability of being good.
These probabilities train a linear scorer on hashed words and word shapes, which then judges
every document, also where the heuristics are silent.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
TRAINING_DOCS = 20_000  # documents that the scorer is fitted on; the votes of all are counted
ROUNDS = 50
BLANKS = r"[\x20\x09-\x0D]+"


def votes(text: Column) -> dict[str, Column]:
    """1 for good, 0 for bad, NULL to abstain; each reads one sign of machine-made or broken text.

    Several of them see the same faults, which is what their accuracy is estimated from.
    """
    words = F.split(text, BLANKS)

    def share(count: Column) -> Column:
        return F.length(count) / F.greatest(F.length(text), F.lit(1))

    def vote(value: Column, good: float, bad: float) -> Column:
        return F.when(value >= bad, 0).when(value <= good, 1)

    endings = F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}[,.]?$"))) / F.size(words)
    again = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, after: word == after)
    return {
        "symbols": vote(share(F.regexp_replace(text, r"[^#*$%&|<>{}]+", "")), 0.005, 0.02),
        "capitals": vote(share(F.regexp_replace(text, r"[^A-Z]+", "")), 0.1, 0.3),
        "marks": vote(share(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")), 0.06, 0.1),
        "endings": vote(endings, 0.15, 0.3),
        "variety": F.when(F.size(words) > 50, vote(1 - F.size(F.array_distinct(words)) / F.size(words), 0.6, 0.8)),
        "repeats": vote(F.size(F.filter(again, lambda same: same)) / F.size(words), 0.1, 0.3),
    }


def posteriors(patterns: list[tuple[tuple[int | None, ...], int]]) -> dict[tuple[int | None, ...], float]:
    """Probability of being good for each combination of votes, given how many documents have it.

    Each heuristic has its own rate of each vote among good and among bad
    documents; the rates and the share of good documents are fitted together.
    """
    if not patterns:
        return {}
    cast = np.array([[2 if v is None else v for v in votes] for votes, _ in patterns])
    weight = np.array([count for _, count in patterns], dtype=float)
    one_hot = np.eye(3)[cast][:, :, :2]  # to abstain says nothing about a document
    objects = cast == 0  # at first, an objection weighs more the rarer its heuristic objects
    good = 1 / (1 + np.exp(-2 - 2 * objects @ np.log((weight @ objects + 1) / (weight.sum() + 1))))
    for _ in range(ROUNDS):
        logs = []
        for belongs in (1 - good, good):
            mass = weight * belongs
            rates = np.einsum("p,pvs->vs", mass, one_hot) + 1
            rates /= rates.sum(axis=1, keepdims=True)
            logs.append(np.log(mass.sum() + 1) + np.einsum("pvs,vs->p", one_hot, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return {votes: float(p) for (votes, _), p in zip(patterns, good)}


def features(docs: DataFrame) -> DataFrame:
    """Hashed shares of words, of their shapes ("Aa," for "Then,"), and of words that follow themselves."""
    text = F.coalesce("text", F.lit(""))
    shapes = F.regexp_replace(F.regexp_replace(text, r"\p{Lu}+", "A"), r"\p{Ll}+", "a")
    words = F.split(F.lower(text), BLANKS)
    again = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, after: F.when(word == after, "same again").otherwise("new"))
    tokens = docs.withColumn("tokens", F.concat(words, F.split(shapes, BLANKS), again))
    hashed = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=FEATURES).transform(tokens)
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed).drop("tokens", "counts")


def fit(docs: DataFrame) -> LogisticRegressionModel | None:
    """Train the scorer on documents with a ``text``; None if none of them has one."""
    texts = docs.select("text").where("length(text) > 0")
    heuristics = votes(F.col("text"))
    voted = texts.select("text", *[vote.alias(name) for name, vote in heuristics.items()])
    counts = voted.groupBy(*heuristics).count().collect()
    if not counts:
        return None
    good = posteriors([(tuple(r[name] for name in heuristics), r["count"]) for r in sorted(counts, key=str)])
    table = docs.sparkSession.createDataFrame(
        [(*pattern, p) for pattern, p in good.items()], ", ".join(f"v_{name} int" for name in heuristics) + ", good double"
    )
    total = sum(r["count"] for r in counts)
    share = min(1.0, TRAINING_DOCS / total)
    sample = voted.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    same = [F.col(name).eqNullSafe(F.col(f"v_{name}")) for name in heuristics]
    both = [F.struct(F.lit(label).alias("label"), weight.alias("weight")) for label, weight in ((1.0, F.col("good")), (0.0, 1 - F.col("good")))]
    labelled = features(sample.join(F.broadcast(table), same)).select("features", F.inline(F.array(*both)))
    return LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=25).fit(labelled.where("weight > 0.001"))


def judge(docs: DataFrame, model: LogisticRegressionModel | None, least: float = 0.5) -> DataFrame:
    """Quality of every document: doc_id, score from 0 to 1, and kept.

    NULL and empty texts score 0.  Repeated rows score alike.
    """
    rows = docs.select("doc_id", "text")
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    judged = model.transform(features(rows))
    score = F.when(F.length("text") > 0, vector_to_array("probability")[1]).otherwise(0.0)
    return judged.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= least)
