"""From raw documents to token ids, in five stages over whole tables.

Each stage gets what the one before it kept, as a table with the columns of
``documents``; the last returns the training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe
from ledgerlake.llm.decontamination import without_contaminated
from ledgerlake.llm.language_id import without_unknown_languages
from ledgerlake.llm.near_duplicates import without_near_duplicates
from ledgerlake.llm.queries import vocabulary
from ledgerlake.llm.repeated_passages import with_passages_removed
from ledgerlake.llm.storage import stored
from ledgerlake.sources.lake import read_table

PIECES = 1 << 16  # that tokenising remembers: its workers share their machines' memory with what earlier stages left


def known_languages(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Drop documents whose text fits no known language."""
    return without_unknown_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Cut long passages that occur more than once; every document stays."""
    return with_passages_removed(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_contaminated(docs, read_table(spark, lake_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary(), remembered=PIECES)
    same = F.col("tokens.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)
    return encoded.select("doc_id", "lang", "source", "tokens.ids", F.size("tokens.ids").alias("n_tokens"), same.alias("lossless"))


STAGES = [
    ("known languages", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("benchmark text", no_benchmark_text),
    ("token ids", token_ids),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = read_table(spark, lake_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, lake_dir), name.replace(" ", "-"))
    return docs
