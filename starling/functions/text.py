"""Text normalization for city names and review words.

Spark has no Unicode normalization function, so ``nfc`` is a small
Arrow-batched Pandas UDF; everything else is built in.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition of each value; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_city(c: str | Column) -> Column:
    """NFC, trimmed, inner white space collapsed to one space, lower case.

    White space is Unicode white space (a no-break space counts too).
    """
    c = F.col(c) if isinstance(c, str) else c
    squeezed = F.regexp_replace(nfc(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def letter_words(c: str | Column) -> Column:
    """Array of the maximal runs of Unicode letters in NFC, lower-cased text."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.lower(nfc(c)), r"[^\p{L}]+")
    return F.filter(parts, lambda w: F.length(w) > 0)
