"""Near-duplicate vectors, found with spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components
from reelscope.llm.groups import meeting_groups, task_key
from reelscope.llm.storage import saved

# Vectors that an average cap should hold, and caps that an average vector lies in.
CAP_VECTORS, VECTOR_CAPS = 64, 16

# Independent product codes.  Filters of one code resemble each other, so a single code would need far more caps.
CODES = 16

# Words of one block of a code; larger codes get more blocks.
BLOCK_WORDS = 2048

# The share of pairs, just similar enough, that may lie in no common cap.
MISSED = 0.01

# Larger caps are compared in parts of this size, and a task gets about so many rows.
PART_VECTORS, TASK_ROWS = 2048, 1 << 15

# Vectors whose caps are listed at a time.
SLICE = 256


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Of two vectors' scores for the same words, those of the ``count`` words that are best for both."""
    if scores.shape[2] <= count:
        return scores
    best = np.argpartition(-scores.min(axis=0), count, axis=1)[:, :count]
    return np.take_along_axis(scores, best[None], axis=2)


class CapFilters:
    """Filter directions made of one random word for each block of a random basis.

    All combinations of a code's words are filters, so a few thousand words
    give millions of directions, and the caps that hold a vector are found
    without trying each one.  A cap holds the vectors whose score for its
    direction reaches ``least``.
    """

    def __init__(self, width: int, filters: int, similarity: float):
        numbers = np.random.default_rng([29, width, filters])
        size = max(2, filters // CODES)
        blocks = min(width, max(2, math.ceil(math.log(size, BLOCK_WORDS))))
        self.words = max(2, math.ceil(size ** (1 / blocks)))
        self.codes = []
        for _ in range(CODES):
            basis = np.linalg.qr(numbers.normal(size=(width, width)))[0]
            words = [numbers.normal(size=(len(axes), self.words)) for axes in np.array_split(basis, blocks)]
            self.codes.append([axes.T @ (w / np.linalg.norm(w, axis=0)) for axes, w in zip(np.array_split(basis, blocks), words)])
        self.least = self._threshold(numbers, width, similarity)

    def _threshold(self, numbers: np.random.Generator, width: int, similarity: float) -> float:
        """The highest score at which all but ``MISSED`` random pairs of this similarity share a cap."""
        pairs, beam = 2000, 32
        one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in numbers.normal(size=(2, pairs, width)))
        other = other - (other * one).sum(axis=1, keepdims=True) * one
        other = similarity * one + math.sqrt(1 - similarity ** 2) * other / np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
        best = np.full(pairs, -np.inf)
        for code in self.codes:
            sums = np.zeros((2, pairs, 1))
            for words in code:
                # The best shared filter is made of words that score well for both; missing it only lowers the threshold.
                scores = highest(np.stack([one @ words, other @ words]), beam)
                sums = highest((sums[:, :, :, None] + scores[:, :, None, :]).reshape(2, pairs, -1), beam)
            best = np.maximum(best, sums.min(axis=0).max(axis=1))
        return float(np.quantile(best, MISSED))

    def caps(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``units`` and the caps that hold them, by row."""
        rows, caps = [], []
        for number, code in enumerate(self.codes):
            scores = [units @ words for words in code]
            row, total, cap = np.arange(len(units)), np.zeros(len(units)), np.full(len(units), number)
            for block, score in enumerate(scores):
                rest = sum((s.max(axis=1) for s in scores[block + 1:]), np.zeros(len(units)))
                sums = total[:, None] + score[row]
                start, word = np.nonzero(sums >= (self.least - rest)[row][:, None])
                row, total, cap = row[start], sums[start, word], cap[start] * self.words + word
            rows.append(row)
            caps.append(cap)
        row, cap = np.concatenate(rows), np.concatenate(caps)
        order = np.argsort(row, kind="stable")
        return row[order], cap[order]


@lru_cache(maxsize=4)
def cap_filters(width: int, filters: int, similarity: float) -> CapFilters:
    return CapFilters(width, filters, similarity)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # Squares of very small or large numbers would leave the range of doubles.
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def with_caps(classes: DataFrame, similarity: float) -> DataFrame:
    """Add ``caps``: keys of the caps that hold ``embedding``; vectors of different lengths share none."""
    filters = 1 << max(4, math.ceil(math.log2(max(1, classes.count()) * VECTOR_CAPS / CAP_VECTORS)))

    @F.pandas_udf("array<long>")
    def caps(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.empty(len(batch), object)
            for width, rows in batch.groupby(batch.map(len)).indices.items():
                for part in np.array_split(rows, math.ceil(len(rows) / SLICE)):
                    row, cap = cap_filters(width, filters, similarity).caps(unit_rows(batch.iloc[part]))
                    found[part] = pd.Series(np.split((cap << 16) + width % (1 << 16), np.searchsorted(row, np.arange(1, len(part))))).to_numpy()
            yield pd.Series(found)

    return classes.withColumn("caps", caps("embedding"))


def smallest_reached(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    first, waiting = np.arange(len(near)), near.any(axis=1)
    while waiting.any():
        seed = waiting.argmax()
        reached = np.zeros(len(near), bool)
        edge = np.array([seed])
        while len(edge):
            reached[edge] = True
            edge = np.flatnonzero(near[edge].any(axis=0) & ~reached)
        first[reached] = seed
        waiting &= ~reached
    return first


def share_earlier(caps: list[np.ndarray], cap: int) -> np.ndarray:
    """Which rows also meet in a cap before ``cap``, where they were counted."""
    row = np.repeat(np.arange(len(caps)), [len(c) for c in caps])
    every = np.concatenate(caps)
    names, column = np.unique(every[every < cap], return_inverse=True)
    held = np.zeros((len(caps), len(names)), np.float32)
    held[row[every < cap], column] = 1
    return held @ held.T > 0


def link_caps(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """``id, to, links``: for the vectors of some caps, the first one reached and how many are linked, each pair in one cap."""
    rows = rows.sort_values(["cap", "low", "high", "id"], ignore_index=True)
    keys = rows[["cap", "low", "high"]].to_numpy()
    edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
    ids, members, part = rows["id"].to_numpy(), rows["members"].to_numpy(), rows["part"].to_numpy()
    found = [pd.DataFrame({"id": ids[:0], "to": ids[:0], "links": members[:0]})]
    for start, end in zip([0, *edges], [*edges, len(rows)]):
        if end - start < 2:
            continue
        cap, low, high = keys[start]
        units = unit_rows(rows["embedding"].iloc[start:end])
        near = np.zeros((end - start, end - start), bool)
        if low == high:
            near[:] = units @ units.T >= similarity
            np.fill_diagonal(near, False)
        else:
            one, other = np.flatnonzero(part[start:end] == low), np.flatnonzero(part[start:end] == high)
            near[np.ix_(one, other)] = units[one] @ units[other].T >= similarity
            near |= near.T
        linked = np.flatnonzero(near.any(axis=1))
        if len(linked):
            near = near[np.ix_(linked, linked)]
            new = near & ~share_earlier(rows["caps"].iloc[start + linked].tolist(), cap)
            at = start + linked
            found.append(pd.DataFrame({"id": ids[at], "to": ids[at[smallest_reached(near)]], "links": new @ members[at]}))
    return pd.concat(found)


def near_vectors(vectors: DataFrame, similarity: float) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``) with an id.

    Vectors are linked when their cosine is ``similarity`` or more.  ``n_links``
    counts the others linked directly, ``component_id`` is the smallest id
    reachable, and the vector with that id is kept.  Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing, nor do
    vectors of different lengths.  Repeated rows count once and get the same
    result; rows without an id give none.  Other columns are ignored.

    Each vector goes to all random spherical caps that hold it, and the vectors
    of a cap are compared.  No linked pair is reported that is not similar
    enough.  A pair just similar enough lies in no common cap with a probability
    of ``MISSED``, a closer one less often.  Equal vectors are compared once.
    The comparisons of a dense group grow with the square of its different
    vectors and are spread over tasks; only counts and one link for each vector
    leave a task.
    """
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    # Two hashes with different seeds, so that equal keys mean equal vectors.
    key = F.when(usable, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    keyed = vectors.where("vec_id is not null").select("vec_id", "embedding", key.alias("key"))
    classes = saved(keyed.where("key is not null").dropDuplicates(["key", "vec_id"]).groupBy("key")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("members"), F.any_value("embedding").alias("embedding")))
    capped = saved(with_caps(classes.drop("key"), similarity))
    total = capped.agg(F.sum(F.size("caps"))).first()[0] or 0
    dealt = meeting_groups(capped.select("*", F.explode("caps").alias("cap")), "cap", "id", PART_VECTORS)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return link_caps(rows, similarity)

    found = saved(dealt.groupBy(task_key(total, TASK_ROWS, "cap", "low", "high")).applyInPandas(link, "id long, to long, links long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "to"))
    named = saved(classes.select("key", "id", "members").join(counts, "id", "left").join(components, "id", "left")
                  .select("key", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                          F.coalesce("component_id", "id").alias("component_id")))
    return (keyed.drop("embedding").join(named, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
