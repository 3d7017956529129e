"""The operators applied to the tables of a lake folder, each over the whole table.

Every query is a function of ``(spark, lake_dir)``.  ``documents`` has ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` says of some documents whether
they are good and toxic; ``pages``, ``embeddings`` and ``benchmark`` are as their names say.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, conversations, decontamination, language_id, licenses, near_duplicates, neighbours
from ledgerlake.llm import periodic_runs, quality, repeated_passages, similarity_join, toxicity, url_filter
from ledgerlake.llm.storage import stored
from ledgerlake.sources.lake import read_table


def vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_notices(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Licence notices found in documents, one row per document and licence."""
    return licenses.find_licenses(read_table(spark, lake_dir, "documents")).drop("row")


def token_digests(spark: SparkSession, lake_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of their decoded text."""
    encoded = bpe.encode(read_table(spark, lake_dir, "documents").select("doc_id", "text"), tokenizer or vocabulary())
    return encoded.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.ids_sha256", "tokens.decoded_sha256")


def similar_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return neighbours.nearest(read_table(spark, lake_dir, "embeddings"), "vec_id % 50 = 0")


def document_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents with a similarity of 85 per cent or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, lake_dir, "documents"), 85).drop("row", "group")


def similar_text_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents with 85 per cent or more of their four-word shingles in common."""
    return similarity_join.similar_text_groups(read_table(spark, lake_dir, "documents"))


def url_verdicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_filter.judge_urls(read_table(spark, lake_dir, "pages"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs, held_out = read_table(spark, lake_dir, "documents"), _held_out(5, 0)
    labels = read_table(spark, lake_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _scored(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), held_out)


def repeated_passage_cuts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, lake_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every page's language, learnt from the documents' languages."""
    model = language_id.fit_languages(read_table(spark, lake_dir, "documents"))
    return language_id.page_languages(read_table(spark, lake_dir, "pages"), model).drop("row")


def benchmark_overlap(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = decontamination.contamination(*(read_table(spark, lake_dir, t) for t in ("documents", "benchmark")))
    listed = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from training."""
    docs, held_out = read_table(spark, lake_dir, "documents"), _held_out(3, 1)
    labels = read_table(spark, lake_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _scored(quality.score_quality(docs, quality.fit_quality(docs, labels)), held_out)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the longest one, and digests of all runs and
    of the text without repetitions."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as l, r.start as s, r.period as p)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.s").alias("start"), (-F.col("top.l")).alias("length"),
        F.col("top.p").alias("period"), F.expr("-1000 * top.l div top.p").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Every conversation's faults, the cheapest repair and a digest of the repaired turns."""
    audits = stored(conversations.audit_conversations(turns), "conversation-audits")
    digests = conversations.conversation_digests(conversations.repaired_turns(turns, audits))
    return audits.drop("n_turns").join(digests, "conv_id", "left").select(
        *audits.drop("n_turns").columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
