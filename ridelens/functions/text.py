"""Normalising printed station names so spelling variants group together.

Spark has no Unicode decomposition function, so the accent stripping runs as
a vectorised pandas UDF. Callers apply it to distinct names only, after the
rows have been reduced on the JVM, so the Python work stays proportional to
the number of different spellings, not to the number of trips.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_folder():
    """The batch function, built here so it is shipped to workers by value
    and needs nothing but the standard library there."""

    def fold(names: pd.Series) -> pd.Series:
        import unicodedata

        def strip(name: str) -> str:
            decomposed = unicodedata.normalize("NFKD", name)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return names.map(lambda s: None if s is None else strip(s))

    return fold


def normalize_name(c: Column | str) -> Column:
    """NFKD-decomposed, accent-free, lower-case, trimmed, single-spaced name."""
    col = F.col(c) if isinstance(c, str) else c
    fold_accents = F.pandas_udf(_accent_folder(), "string")
    folded = F.lower(fold_accents(col))
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def strip_spaces(c: Column) -> Column:
    """Text without the white space around it, tabs and line ends included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
