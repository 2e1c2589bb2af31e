"""The corpus pipeline: from raw documents to a decontaminated, mixed and sharded training set.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``, where ``folder`` holds the
tables ``labels`` and ``benchmark``, and returns the documents that go on; the last adds each one's shard. ``run`` applies them
to the folder's ``documents`` and writes every stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm import decontamination, mixing, quality_classifier, sharding, simhash
from legwork.llm.frames import documents
from legwork.session import checkpoint_dir

LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, doesn't reject."""
    net = quality_classifier.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality_classifier.score(F.col("text"), net) >= LEAST_QUALITY)


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of 3-word shingles link at 2 or fewer bits."""
    return simhash.one_of_each(docs, shingle_words=3, distance=2)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no 10 consecutive words of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources at their target weights; a document taken n times is there n times."""
    return mixing.mixed(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with a shard from 0 to 15, of near equal bytes."""
    return sharding.sharded(docs, shards=16)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", near_duplicates_removed),
    ("benchmark decontamination", decontaminated),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; each reads what the one before wrote."""
    docs = documents(spark, folder)
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{base}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
