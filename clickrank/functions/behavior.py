"""Behaviour predicates.

The exact rule compares the behaviour as written: case, spaces and Unicode
form all matter, and null or empty is never a match.  The lenient rule first
normalizes the value (NFKC, zero-width characters removed, trimmed, lower
case), so that variants written by misconfigured collectors still count.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

PAGE_VIEW = "pv"
# The other behaviours of the clickstream: add to cart, favourite, purchase.
CART, FAV, BUY = "cart", "fav", "buy"

# Zero-width characters dropped by the lenient rule: zero width space,
# zero width non-joiner, zero width joiner, word joiner, byte-order mark.
ZERO_WIDTH = ("​", "‌", "‍", "⁠", "﻿")


def matches(behavior: Column, value: str = PAGE_VIEW) -> Column:
    """Exact match; null for a null behaviour, which filters and ``count_if`` treat as false.

    Kept a plain comparison so that the optimizer can push it into the scan.
    """
    return behavior == F.lit(value)


def is_match(behavior: Column, value: str = PAGE_VIEW) -> Column:
    """Exact match as a boolean that is false, never null, for a null behaviour."""
    return F.coalesce(behavior == F.lit(value), F.lit(False))


def normalize_text(s: str | None) -> str | None:
    """NFKC, zero-width characters removed, surrounding white space removed, lower case."""
    if s is None:
        return None
    t = unicodedata.normalize("NFKC", s)
    for z in ZERO_WIDTH:
        t = t.replace(z, "")
    return t.strip().lower()


def _normalizer_udf():
    """A pandas UDF applying :func:`normalize_text`; built here so that it ships by value."""
    zero_width = ZERO_WIDTH

    def norm(s):
        t = unicodedata.normalize("NFKC", s)
        for z in zero_width:
            t = t.replace(z, "")
        return t.strip().lower()

    @pandas_udf(StringType())
    def normalized_behavior(values: pd.Series) -> pd.Series:
        normalized = {v: norm(v) for v in values.dropna().unique()}
        return values.map(normalized.get, na_action="ignore")

    return normalized_behavior


def with_lenient_view(events: DataFrame, value: str = PAGE_VIEW, out: str = "is_view") -> DataFrame:
    """Add a boolean column that is true when the normalized behaviour equals ``value``.

    Each row is judged where it is, so that no join gathers the many rows of one
    behaviour; of the rows that Python gets at a time, it normalizes each value once.
    """
    is_view = _normalizer_udf()(F.col("behavior")) == F.lit(value)
    return events.withColumn(out, F.coalesce(is_view, F.lit(False)))
