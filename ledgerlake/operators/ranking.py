"""Top-k per group without ranking a whole group in one task.

A plain ``row_number`` over ``partitionBy(group)`` sends every row of a group
to one task; a month of deals at scale is far too big for that.  Ranking first
within (group, hash bucket of the entity) keeps at most ``k`` rows per bucket,
and the final rank then sorts at most ``k * buckets`` rows per group.  The
result is exact because every true top-k row is in the top k of its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_by: Sequence[str],
    buckets: int = 64,
    rank_as: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per ``groups`` by ``order`` (a total order is expected:
    include a unique tie-breaker).  ``spread_by`` are columns hashed into
    ``buckets`` for the first stage."""
    groups = list(groups)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    pruned = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return pruned.withColumn(rank_as, F.row_number().over(final)).where(F.col(rank_as) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_as: str = "rank") -> DataFrame:
    """Global top-k: Spark plans ``orderBy().limit()`` as a distributed
    take-ordered (each task keeps its k best), then ranks the k survivors."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_as, F.row_number().over(Window.orderBy(*order)))
