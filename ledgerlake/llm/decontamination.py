"""Find benchmark passages in a corpus by winnowing.

Items and documents are word sequences.  A passage counts when ``WINDOW``
consecutive words of an item occur in a document; an item shorter than that counts
when it occurs whole.

Of the ``GRAM``-word grams in each window, winnowing keeps the one with the least
hash.  Equal windows keep the same gram, so every shared window leaves one shared
fingerprint at least, and only about a quarter of the positions is looked up.  A
shared fingerprint is then extended word by word on both sides, which confirms the
match on the words themselves.  Short items are looked up whole, for the lengths
that the benchmark has.  All steps are column expressions and joins.

Fingerprints travel without their texts.  A document's words are only cut out again around
its hits, so the work grows with its length and not with the square of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import count_words, gram_hashes, word_hashes, words

WINDOW, GRAM = 10, 3
PRINTS = "array<struct<at:int,size:int,key:bigint>>"
REACH = WINDOW - GRAM  # words that a window has around its gram
MARKS = (1 << 20) - 1  # bits of a row's hash that tell texts without hits apart


def _fingerprints(texts: DataFrame, short: list[int], whole_only: bool) -> DataFrame:
    """Add ``prints``, the fingerprints of ``words``: structs of ``at``, ``size`` and ``key``.

    ``short`` lists the item lengths below a window; with ``whole_only`` they apply to
    texts of exactly that length.
    """
    hashed = texts.withColumn("h", word_hashes("words")).withColumn(
        "g", F.transform(gram_hashes("h", GRAM), lambda x: x.bitwiseAND(-8)))
    # The low bits say how far from the window's start a gram is: the first of equal grams wins.
    least = ", ".join(f"g[i + {j}] | {j}L" for j in range(REACH + 1))
    starts = (f"if(size(words) >= {WINDOW}, array_distinct(transform(sequence(0, size(words) - {WINDOW}), "
              f"i -> i + cast(least({least}) & 7 as int))), cast(array() as array<int>))")
    prints = [F.expr(f"transform({starts}, at -> struct(at, {GRAM} as size, g[at] as key))")]
    for n in short:
        whole = F.transform(gram_hashes("h", n), _print(n))
        prints.append(F.when(F.size("words") == n, whole).otherwise(F.array().cast(PRINTS)) if whole_only else whole)
    return hashed.select(*texts.columns, F.concat(*prints).alias("prints"))


def _print(size: int):
    return lambda key, at: F.struct(at.alias("at"), F.lit(size).alias("size"), key.alias("key"))


def _exploded(df: DataFrame, column: str, *others: str) -> DataFrame:
    """A row for each element of an array.

    Outer, and filtered afterwards: Catalyst would move a filter on the array below its own
    steps and evaluate them once more for every element.
    """
    return df.select(*others, F.explode_outer(column).alias(column)).where(F.col(column).isNotNull())


def _around(place: str) -> str:
    """SQL for the words of fingerprint ``place`` and those around it, nearest first."""
    return (f"""struct({place}.key as key, {place}.size as size, {place}.at as at, slice(words, {place}.at + 1, {place}.size) as gram,
        if({place}.at = 0, array(), reverse(slice(words, greatest({place}.at - {REACH}, 0) + 1, least({place}.at, {REACH})))) as before,
        slice(words, {place}.at + {place}.size + 1, {REACH}) as after)""")


def _anchors(items: DataFrame, short: list[int]) -> DataFrame:
    """Fingerprints of the items with the words around them."""
    one = _exploded(_fingerprints(items, short, True), "prints", "item_id", "words")
    need = F.least(F.size("words"), F.lit(WINDOW)).alias("need")
    return one.select("item_id", need, F.expr(_around("prints")).alias("item")).select("item_id", "need", "item.key", "item.size", F.struct(
        "item.gram", "item.before", "item.after").alias("item")).distinct()


def _run(side: str) -> Column:
    """How many words in a row agree on one side of the gram, up to ``REACH``."""
    run = F.lit(REACH)
    for j in reversed(range(REACH)):
        run = F.when(F.coalesce(F.expr(f"get(item.{side}, {j}) = get(near.{side}, {j})"), F.lit(False)), run).otherwise(j)
    return run


def _marked(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """``texts`` without most of those that have no hits, so that few texts travel to their hits.

    Every task gets the last bits of the hashes that ``hits`` has, a million numbers at most.
    """
    marks = hits.select(F.col("row").bitwiseAND(MARKS).alias("mark")).distinct()
    return texts.join(F.broadcast(marks), F.col("row").bitwiseAND(MARKS) == F.col("mark"), "left_semi")


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where benchmark items occur in documents: ``row``, ``item_id`` and the matching
    words ``[start, stop)`` of the document, repeats removed."""
    items = items.select("item_id", words("text").alias("words")).where("size(words) > 0")
    lengths = items.select(F.size("words").alias("n")).where(f"n < {WINDOW}").distinct()
    short = sorted(r.n for r in lengths.collect())  # nine lengths at most
    anchors = stored(_anchors(items, short), "benchmark-anchors")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    prints = _exploded(_fingerprints(texts.select("row", words("text").alias("words")), short, False), "prints", "row").select("row", "prints.*")
    hits = prints.join(anchors.select("key", "size").distinct(), ["key", "size"]).groupBy("row").agg(
        F.collect_set(F.struct("key", "size", "at")).alias("hits"))
    hits = stored(hits, "benchmark-hits")
    near = F.expr(f"transform(hits, hit -> {_around('hit')})").alias("near")
    places = _exploded(_marked(texts, hits).join(hits, "row").select("row", "hits", words("text").alias("words")).select(
        "row", near), "near", "row")
    found = places.select("row", "near.key", "near.size", "near").join(anchors, ["key", "size"]).where("near.gram = item.gram").select(
        "row", "item_id", F.col("near.at").alias("at"), "size", "need", _run("before").alias("left"), _run("after").alias("right"))
    return found.where("left + size + right >= need").select(
        "row", "item_id", (F.col("at") - F.col("left")).alias("start"),
        (F.col("at") + F.col("size") + F.col("right")).alias("stop")).distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other
    columns are ignored.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside matches), ``items`` (sorted ids of the items found),
    ``contaminated`` and ``row`` (a hash of doc_id and text).  Null texts have no
    words.  Items with equal ids count once; an item without an id marks words but is
    not listed.
    """
    hits = benchmark_matches(docs, items).groupBy("row").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"), F.collect_set("item_id").alias("items")).select(
        "row", "items", F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.stop - 1)))))").alias("n"))
    sizes = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", count_words("text").alias("n_words"))
    return sizes.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort("items"), F.array().cast(hits.schema["items"].dataType)).alias("items"),
        F.col("n").isNotNull().alias("contaminated"), "row")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = benchmark_matches(docs, items).select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(found, "_row", "left_anti").drop("_row")
