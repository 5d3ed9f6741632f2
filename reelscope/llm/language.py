"""Language identification with high-dimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512

# Letters a to z have a vector each; all other letters share the remaining ones.
SYMBOLS = 128

# Texts turned into profiles together.
TEXTS = 128

# Different trigrams whose vectors are in memory at a time.
TRIGRAMS = 1 << 15

UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """The symbol of every code point: 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        character = chr(point)
        if "a" <= character <= "z":
            table[point] = point - 96
        elif character.isalpha():
            table[point] = 27 + point % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, ...]:
    """A random vector of ones and minus ones per symbol, permuted for the first, second and third place of a trigram."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return tuple(np.roll(vectors, 2 - place, axis=1) for place in range(3))


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the letter trigrams of a text; other characters count as word ends."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = letter_symbols()[points].astype(np.int32)
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    return codes[symbols[1:-1] > 0]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One vector per text: the sum over its trigrams of the product of their three letter vectors."""
    codes = [trigrams(text) for text in texts]
    sizes, joined = np.array([len(c) for c in codes]), np.concatenate(codes)
    present = np.flatnonzero(np.bincount(joined, minlength=1))
    place = np.zeros(SYMBOLS ** 3, np.int32)
    place[present] = np.arange(len(present))
    owner, column = np.repeat(np.arange(len(texts)), sizes), place[joined]
    first, second, third = letter_vectors()
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(present), TRIGRAMS):
        part = present[start:start + TRIGRAMS]
        inside = (column >= start) & (column < start + TRIGRAMS)
        cells = owner[inside] * len(part) + column[inside] - start
        counts = np.bincount(cells, minlength=len(texts) * len(part)).reshape(len(texts), -1).astype(np.float32)
        total += counts @ (first[part // SYMBOLS ** 2] * second[part // SYMBOLS % SYMBOLS] * third[part % SYMBOLS])
    return total


def language_prototypes(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their unit vectors, from all rows of ``examples`` (``text, lang``) with a language.

    Each task adds up its own texts, so ``DIMENSIONS`` numbers per language leave it.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for i in range(0, len(texts), TEXTS):
                    totals[lang] = totals.get(lang, 0) + profiles(texts[i:i + TEXTS]).sum(axis=0, dtype=float)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "dimension": range(DIMENSIONS), "value": total})

    rows = (examples.where("lang is not null").select("lang", "text")
            .mapInPandas(bundle, "lang string, dimension int, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas())
    table = rows.pivot(index="lang", columns="dimension", values="value").sort_index()
    vectors = table.to_numpy(float).reshape(len(table), DIMENSIONS)
    return table.index.tolist(), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def identify_languages(docs: DataFrame, prototypes: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the cosine to the nearest prototype (0 if negative).

    Whole texts are compared.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text if no language was learned.
    Ties go to the first language by name.  All rows and columns stay;
    columns of these names are replaced.
    """
    languages, vectors = prototypes

    def guess(texts: list[str | None]) -> pd.DataFrame:
        found = profiles(texts)
        length = np.linalg.norm(found, axis=1)
        cosine = found @ vectors.T / np.maximum(length, 1e-12)[:, None]
        known = length > 0
        return pd.DataFrame({
            "lang": np.where(known, np.array(languages, object)[cosine.argmax(axis=1)], UNDETERMINED),
            "score": np.where(known, cosine.max(axis=1).clip(0, 1), 0.0)})

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.concat([guess(texts[i:i + TEXTS]) for i in range(0, len(texts), TEXTS)]
                            or [pd.DataFrame({"lang": [], "score": []})], ignore_index=True)

    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    return (docs.withColumn("guess", identify("text"))
            .withColumns({"lang_pred": F.col("guess.lang"), "lang_score": F.col("guess.score")}).drop("guess"))
