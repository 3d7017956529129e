"""Join strategies for facts against registries.

Registries here grow with the data (except the condominium list), so they are
joined by shuffle by default and adaptive execution turns a join into a
broadcast only when the measured side is small.

``pair_counts`` handles many-to-many joins whose result is only aggregated:
both sides are first aggregated on the join key, so a key holding a large
share of all rows is collapsed to a handful of rows before any shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_pairs(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    fact_groups: Sequence[str],
    dim_groups: Sequence[str],
    fact_sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregated inner join of two many-to-many tables on ``key``.

    Returns one row per (``fact_groups``, ``dim_groups``) with ``pairs`` = the
    number of joined row pairs and, for each column ``c`` of ``fact_sums``,
    ``c`` = the sum of ``c`` over all pairs (null when every value is null).

    Facts are aggregated per (key, fact_groups) and the dimension per (key,
    dim_groups) before the join, each with map-side partial aggregation.  The
    join then sees at most one row per key and group on either side, so its
    size does not grow with repeated rows and a hot key cannot overload one
    task.
    """
    fact_groups, dim_groups = list(fact_groups), list(dim_groups)
    f = facts.where(F.col(key).isNotNull()).groupBy(key, *fact_groups).agg(
        F.count(F.lit(1)).alias("_nf"), *[F.sum(c).alias(f"_s_{c}") for c in fact_sums]
    )
    d = dim.where(F.col(key).isNotNull()).groupBy(key, *dim_groups).agg(F.count(F.lit(1)).alias("_nd"))
    joined = f.join(d, key, "inner")
    return joined.groupBy(*fact_groups, *dim_groups).agg(
        F.sum(F.col("_nf") * F.col("_nd")).alias("pairs"),
        *[F.sum(F.col(f"_s_{c}") * F.col("_nd")).alias(c) for c in fact_sums],
    )
