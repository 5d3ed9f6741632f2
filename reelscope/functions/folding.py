"""One form for all spellings of a text that differ in case, white space or Unicode form."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold(text: str) -> str:
    """``text`` case-folded, composed, with single spaces between words and none at either end."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFD", text).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


def folded(text: Column) -> Column:
    """``fold`` for a column without NULLs.

    Spark has neither full case folding nor Unicode normalization, so this runs
    in Python.  Apply it to grouped rows, which hold each spelling once or a few
    times; equal values of a batch are folded once.
    """

    @F.pandas_udf("string")
    def fold_batch(batch: pd.Series) -> pd.Series:
        codes, spellings = pd.factorize(batch)
        return pd.Series([fold(s) for s in spellings], dtype=object).take(codes).reset_index(drop=True)

    return fold_batch(text)
