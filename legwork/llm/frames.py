"""Words, checkpoints and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.session import checkpoint_dir

WHITE_SPACE = "[ \t-\r]+"
BROADCAST_ROWS = 100_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table of a folder."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def utf8_bytes(text: Column) -> Column:
    """UTF-8 length as a long, 0 for a null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared checkpoint folder from then on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows, else unchanged.

    ``df`` should be settled, as its rows are counted first. Its rows must be narrow.
    """
    return F.broadcast(df) if df.count() <= rows else df
