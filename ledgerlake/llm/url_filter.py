"""Allow or block URLs: by rules where one fits, else by gradient-boosted trees.

The trees see lexical features only: lengths, depth, digit ratio, entropy, parameter
counts, and how the URLs under the same suffix were judged.  They learn from the URLs
that rules label.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import lower_ascii

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SAMPLE = 20_000  # labelled URLs to learn from


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return parts[0], parts[1]


def _ruled(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``rule`` and its ``ruled`` verdict, of the longest rule that fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda x: (len(x[0]), x[0])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return urls.withColumns({"rule": rule, "ruled": verdict})


FEATURES = {
    "url_length": "length(url)", "host_length": "length(host)", "path_length": "length(path)",
    "labels": "size(split(host, '[.]'))", "depth": "size(split(path, '/'))",
    "digits": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "hyphens": "length(regexp_replace(host, '[^-]', ''))",
    "parameters": "length(regexp_replace(url, '[^&=]', ''))",
    "entropy": "aggregate(transform(array_distinct(split(host, '')), c -> (length(host) - length(replace(host, c, ''))) "
               "/ greatest(length(host), 1)), 0D, (sum, p) -> sum - if(p > 0, p * log2(p), 0D))",
}


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Judge every URL.

    ``pages`` needs ``page_id`` and ``url``.  Returns one row per input row:
    ``page_id``, ``host``, ``path``, ``rule`` (the longest rule whose domain and path
    prefix fit, or null), ``verdict`` (the rule's, else the trees') and ``blocked`` (the
    trees' probability, null where nothing could be learnt).  Null URLs have an empty
    host and path.  The trees learn from at most ``sample`` different URLs with a rule,
    drawn from each verdict and weighted by how many it has; a suffix is judged by all
    of its URLs with a rule.  When all these have one verdict, it applies to every URL,
    and without any, URLs are allowed.
    """
    config.checkpoint_root(pages.sparkSession)
    host, path = host_and_path("url")
    urls = _ruled(pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host_"), path.alias("path")).select(
        "page_id", "url", lower_ascii("host_").alias("host"), "path"), rules)
    urls = urls.withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
    known = stored(urls.where("ruled is not null").drop("page_id").distinct(), "ruled-urls")
    counts = {r.ruled: r["count"] for r in known.groupBy("ruled").count().orderBy("count", "ruled").collect()}
    if len(counts) < 2:
        return urls.select("page_id", "host", "path", "rule", F.coalesce(
            "ruled", F.lit(next(iter(counts), "allow"))).alias("verdict"), F.lit(None).cast("double").alias("blocked"))
    parts, left = [], sample
    for k, (verdict, n) in enumerate(counts.items()):  # the rarest first, which leaves its rest to the others
        size = min(n, max(1, left // (len(counts) - k)))
        left -= size
        parts.append(known.where(F.col("ruled") == verdict).orderBy(F.xxhash64("url"), "url").limit(size).withColumn("weight", F.lit(n / size)))
    suffixes = stored(known.groupBy("suffix").agg(F.avg((F.col("ruled") == "block").cast("double")).alias("share")), "suffixes")
    share = F.coalesce("share", F.lit(suffixes.agg(F.avg("share")).first()[0]))
    columns = {k: F.expr(v).cast("double") for k, v in FEATURES.items()} | {"suffix_share": share}
    assemble = VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="keep")
    picked = reduce(DataFrame.union, parts).join(suffixes, "suffix", "left").withColumns(columns).withColumn(
        "label", (F.col("ruled") == "block").cast("double"))
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=1, cacheNodeIds=False, weightCol="weight").fit(
        assemble.transform(picked).select("features", "label", "weight").coalesce(2).checkpoint())
    judged = trees.transform(assemble.transform(urls.join(suffixes, "suffix", "left").withColumns(columns)))
    blocked = vector_to_array("probability")[1]
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(blocked >= 0.5, "block").otherwise("allow")).alias("verdict"), blocked.alias("blocked"))
