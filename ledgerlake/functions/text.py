"""Text normalisation for names, cities and property types."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash_spaces(c) -> Column:
    """Trim surrounding white space and collapse inner runs to one space; keeps
    case and accents.  White space includes Unicode spaces such as no-break
    space (``(?U)`` makes the JVM regex Unicode-aware)."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def trim_lower(c) -> Column:
    """Trim surrounding white space (Unicode-aware) and lower-case; used for
    property types."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


@pandas_udf(StringType())
def _casefold(s: pd.Series) -> pd.Series:
    return s.str.casefold()


def casefold(c) -> Column:
    """Full Unicode case folding (``'ß'`` folds to ``'ss'``), vectorised through Arrow.

    Spark's ``lower`` applies simple lower-casing only, so names that differ in
    characters such as ``ß`` or ligatures would not compare equal with it.
    """
    return _casefold(_col(c))


def name_key(c) -> Column:
    """Comparison key of a registered name: spaces squashed, then case-folded."""
    return casefold(squash_spaces(c))
