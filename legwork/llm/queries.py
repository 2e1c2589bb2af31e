"""Each corpus operator applied to the ``documents`` of a folder of tables, with a fixed result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm import (
    decontamination,
    hard_negatives,
    licences,
    line_dedup,
    merkle,
    mixing,
    nearest,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from legwork.llm.frames import documents, embeddings, utf8_bytes

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, each shard's rows numbered from 0."""
    rows = sharding.shard_slots(documents(spark, folder), shards=16)
    return rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in the documents, with the licence that each is most like."""
    return licences.licence_notices(documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one, or an earlier part of it, has."""
    return line_dedup.without_repeats(documents(spark, folder)).select("doc_id", "lines_cut", "text")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document, and whether the quality rules keep it."""
    return quality_rules.judged(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts and a digest of those of known form, and the spans of all."""
    found = secret_scan.secrets(documents(spark, folder))
    known = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index(secret_scan.RANDOM))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)),
        F.sha2(secret_scan.listed(known).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a network trained on the folder's labels."""
    docs = documents(spark, folder)
    net = quality_classifier.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select(
        "doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), quality_classifier.score(F.col("text"), net).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 10 consecutive words of a benchmark item, and the items."""
    found = decontamination.contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of every document, under the 32k piece model in the folder ``tokenizers``.

    That folder defaults to the one that TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counted = documents(spark, folder).select(
        "doc_id", utf8_bytes(F.col("text")).alias("n_bytes"), token_counts.token_count(F.col("text"), model).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id that links of 2 or fewer bits reach from it."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    taken = mixing.Mix(documents(spark, folder)).copies()
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def vector_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th of the ``embeddings``, for its 5 nearest rows of the same label.

    Every 7th row takes part under the next label, as noisy labels do.
    """
    rows = embeddings(spark, folder)
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", noisy), anchors=F.col("vec_id") % 50 == 0)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document in a manifest of all, checked against a copy in which half of the texts lost their line breaks."""
    docs = documents(spark, folder)
    joined = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(joined, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", merkle.leaf_hash(F.col("text")).alias("leaf"), merkle.leaf_hash(received).alias("received")
    )
    return merkle.checked(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified"
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every 20th of them."""
    return nearest.nearest(embeddings(spark, folder), queried=F.col("vec_id") % 20 == 0, k=20)
