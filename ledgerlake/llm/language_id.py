"""Language identification by Bayesian evidence fusion.

Three independent kinds of evidence are multiplied: how likely the text's character
n-grams are in each language, how often a declared language is the true one, and how
languages are spread over the text's origin.  The last is a hierarchy: a host's prior
is smoothed towards its address suffix's, and that towards the whole corpus'.  Its
counts are sums of the text probabilities over all rows, by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.buffers import SpanHashes, blocks
from ledgerlake.llm.sampling import labelled_sample
from ledgerlake.llm.shipping import shared
from ledgerlake.llm.storage import stored

SIZE, BITS = 3, 16
SAMPLE = 500  # texts of each language to learn from
WEIGHT = 50  # n-grams that a text counts as at most; its n-grams aren't independent
TRUST = 0.9  # how often a declared language is the true one
SMOOTHING = 20.0  # rows that a wider origin's prior counts as

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _grams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that hold a letter, and the text of each."""
    gram = (SpanHashes(_LOWER[data]).grams(SIZE) >> np.uint64(64 - BITS)).astype(np.int64)
    letters = np.concatenate(([0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128))))
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(gram)]
    keep = (np.arange(len(gram)) + SIZE <= at[text + 1]) & (letters[SIZE:] - letters[: len(gram)] == SIZE)
    return gram[keep], text[keep]


class LanguageModel:
    """Log probabilities of n-grams by language, against those of unknown text."""

    def __init__(self, languages: list[str], table: np.ndarray) -> None:
        self.languages, self.table = languages, table

    def evidence(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A row of log-likelihood ratios for each text, all zeros without letters."""
        gram, text = _grams(data, at)
        counts = np.bincount(text, minlength=len(at) - 1)
        scale = np.minimum(counts, WEIGHT) / np.maximum(counts, 1)
        return np.column_stack([np.bincount(text, row[gram], len(counts)) * scale for row in self.table])


def fit_languages(docs: DataFrame, label: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from at most ``sample`` texts of each language that column ``label`` names.
    A language whose texts have no letters stays unknown."""
    labels = docs.select("doc_id", F.col(label).alias("label")).where("label is not null")
    languages = sorted(r.label for r in labels.select("label").distinct().collect())
    texts = labelled_sample(docs, labels, languages, sample) if languages else []
    table = np.full((len(languages), 1 << BITS), 0.5)
    for k, language in enumerate(languages):
        column = pa.array([t for t, v in texts if v == language], pa.large_binary())
        for _, data, at in blocks([pa.RecordBatch.from_arrays([column], ["text"])]):
            table[k] += np.bincount(_grams(data, at)[0], minlength=1 << BITS)
    learnt = table.max(axis=1) > 0.5
    languages, table = [n for n, x in zip(languages, learnt) if x], table[learnt]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)) + BITS * np.log(2))


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """The most probable language of every row.

    ``texts`` needs ``row`` (a key), ``text``, ``declared`` (a language or null),
    ``host`` and ``suffix``.  Returns ``row``, ``language``, ``confidence`` (its
    probability), ``text_language`` (by the text alone) and ``foreign`` (whether the text
    has letters, but fits every known language worse than random ones would), one row per
    input row.  Where the text says nothing, the declared language and the origin decide.
    ``language`` is null for foreign texts and where nothing says anything.  A null or
    unknown declared language says nothing; null hosts form one origin.
    """
    names = model.languages
    if not names:
        return texts.select("row", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("language", "string"), ("confidence", "double"), ("text_language", "string"))), F.lit(False).alias("foreign"))
    learnt = shared(texts.sparkSession, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in blocks(batches):
            found = learnt().evidence(data, at)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("row", "declared", "host", "suffix")), *map(pa.array, found.T)],
                ["row", "declared", "host", "suffix", *(f"e{k}" for k in range(len(names)))])

    lists = ", ".join(f"e{k} double" for k in range(len(names)))
    known = stored(texts.select("row", "text", "declared", F.coalesce("host", F.lit("")).alias("host"), F.coalesce(
        "suffix", F.lit("")).alias("suffix")).mapInArrow(run, f"row long, declared string, host string, suffix string, {lists}"), "language-evidence")

    evidence = [F.col(f"e{k}") for k in range(len(names))]
    top = F.greatest(*evidence) if len(names) > 1 else evidence[0]
    total = sum((F.exp(e - top) for e in evidence), F.lit(0.0))
    sums = [F.sum(F.when(top > 0, F.exp(e - top) / total).otherwise(0.0)) for e in evidence]
    hosts = known.groupBy("suffix", "host").agg(*(s.alias(f"h{k}") for k, s in enumerate(sums)))
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"h{k}").alias(f"s{k}") for k in range(len(names))))
    overall = suffixes.agg(*(F.sum(f"s{k}") for k in range(len(names)))).first()
    whole = sum(x or 0.0 for x in overall)
    base = [((x or 0.0) + 1) / (whole + len(names)) for x in overall]

    def smoothed(prefix: str, wider: list) -> list:
        n = sum((F.col(f"{prefix}{k}") for k in range(len(names))), F.lit(0.0))
        return [(F.col(f"{prefix}{k}") + SMOOTHING * w) / (n + SMOOTHING) for k, w in enumerate(wider)]

    priors = hosts.join(suffixes, "suffix").select("suffix", "host", *(
        F.log(p).alias(f"p{k}") for k, p in enumerate(smoothed("h", smoothed("s", [F.lit(b) for b in base])))))
    wrong = float(np.log((1 - TRUST) / max(1, len(names) - 1)))
    declares = F.coalesce(F.col("declared").isin(names), F.lit(False))
    said = [F.when(~declares, 0.0).when(
        F.col("declared") == name, float(np.log(TRUST))).otherwise(wrong) for name in names]
    fused = known.join(priors, ["suffix", "host"]).select("row", top.alias("top"), (
        declares | F.lit(whole > 0)).alias("hinted"), F.array_max(F.array(*(
        F.struct(e.alias("x"), F.lit(n).alias("name")) for e, n in zip(evidence, names)))).alias("text"), F.array(*(
            F.struct((e + s + F.col(f"p{k}")).alias("x"), F.lit(n).alias("name"))
            for k, (e, s, n) in enumerate(zip(evidence, said, names)))).alias("all"))
    best = fused.withColumn("best", F.array_max("all"))
    share = 1 / F.expr("aggregate(all, 0D, (sum, y) -> sum + exp(y.x - best.x))")
    fits = F.col("top") > 0
    decided = fits | (F.col("top") == 0) & F.col("hinted")
    return best.select("row", F.when(decided, F.col("best.name")).alias("language"), F.when(decided, share).alias("confidence"),
                       F.when(fits, F.col("text.name")).alias("text_language"), (F.col("top") < 0).alias("foreign"))


def page_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of web pages (``page_id``, ``url``, ``html``) from their visible text,
    the markup's ``lang`` attribute and the address.  Returns ``row``, ``page_id``,
    ``language``, ``confidence`` and ``text_language`` as ``identify_languages`` does."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#:]*)", 1), F.lit("")))
    visible = F.regexp_replace("html", r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;", " ")
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]{2,3})""", 1))
    texts = pages.select(F.xxhash64("page_id", "url", "html").alias("row"), "page_id", visible.alias("text"), declared.alias(
        "declared"), host.alias("host"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"))
    found = identify_languages(texts, model).drop("foreign").dropDuplicates(["row"])
    return pages.select(F.xxhash64("page_id", "url", "html").alias("row"), "page_id").join(found, "row")


def without_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``lang``, ``source``) without the documents whose
    text has letters, but fits none of the languages that column ``lang`` names.  ``lang``
    counts as the declared language and ``source`` as the host.  Texts that say nothing
    stay, and all do when no language could be learnt."""
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", F.col("lang").alias("declared"),
                        F.col("source").alias("host"), F.lit("").alias("suffix"))
    rejected = identify_languages(texts, fit_languages(docs)).where("foreign").select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(rejected, "_row", "left_anti").drop("_row")
