"""Ready-made jobs over a folder of stored tables, each ``(spark, root) -> DataFrame``.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrace.llm import byte_pairs, language_id, packing, quality_rules, ranked_search, secret_scan, segmentation, sharding, simhash, token_counts, vector_search, weak_labels
from calltrace.llm.components import shared_folder

TOKEN_LIMIT = 4096
SHARDS = 16
NEIGHBOURS = 20
SEGMENTATIONS = 4
MATCHES = 10


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the context length."""
    count = token_counts.token_count(F.col("text"), tokenizer("piece_bpe_32k.model"))
    docs = table(spark, root, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document, judged against the labelled good ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    ratios = quality_rules.bucket_ratios(docs, table(spark, root, "labels").where("quality = 1"))
    return quality_rules.judge(docs, ratios).select("doc.doc_id", "found.*")


def document_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Sampled segmentations of each whole document, to vary the tokens seen in training, and whether they decode to its text."""
    return segmentation.segmented(table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"), SEGMENTATIONS)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document from a classifier that learns from heuristics."""
    docs = table(spark, root, "documents")
    return weak_labels.judge(docs, weak_labels.fit(docs))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The most similar vectors to every twentieth one, by inner product of whole-number components."""
    rows = table(spark, root, "embeddings").where(vector_search.usable(F.col("embedding")))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return vector_search.top_k(whole, whole.where("vec_id % 20 = 0"), NEIGHBOURS)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, with equal row counts."""
    dealt = sharding.deal(table(spark, root, "documents"), SHARDS)
    return dealt.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts of the three general kinds, and all spans."""
    found = table(spark, root, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(number, kinds),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def held_out() -> Column:
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    samples = language_id.learn(docs.where(~held_out()))
    named = docs.select("doc_id", held_out().alias("held_out"), language_id.language(F.col("text"), samples).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences."""
    return packing.pack(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    passed = byte_pairs.round_trip(F.col("text"), tokenizer("byte_bpe_50k.json"))
    return table(spark, root, "documents").select("doc_id", passed.alias("passed")).select(
        "doc_id",
        F.size("passed.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("passed.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("passed.text", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share most with each benchmark item, to judge how far the corpus gives it away."""
    index = ranked_search.build_index(table(spark, root, "documents"), f"{shared_folder(spark)}/index-{uuid.uuid4().hex}")
    items = table(spark, root, "benchmark").select(F.col("item_id").cast("long").alias("query"), "text")
    return ranked_search.search(index, items, MATCHES).withColumnRenamed("query", "item_id")


# The same matches by scoring every document that shares a term with an item (DuckDB).
BENCHMARK_MATCHES_SQL = r"""
WITH split AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM split
), frequency AS (
    SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL
), length AS (
    SELECT doc_id, sum(tf)::BIGINT AS words FROM frequency GROUP BY ALL
), corpus AS (
    SELECT count(*) AS documents, sum(words)::BIGINT AS words FROM length
), weight AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM frequency, corpus GROUP BY term
), scored AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf)
        // (1000 * tf + 8 * (10 + (90 * length.words * corpus.documents) // corpus.words))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE item_id IS NOT NULL)
    JOIN frequency USING (term) JOIN length USING (doc_id) JOIN weight USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
