"""Toxic passages: maximum-scoring runs of words, judged against what chance would give."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word features are hashed into so many buckets, which bounds the model.
BUCKETS = 1 << 18

# Added to every count (the Dirichlet prior), and standard errors by which log-odds shrink.
PRIOR = 1.0
SHRINKAGE = 2.6

# What every word costs a passage.  Without it, passages would never end.
WORD_COST = 0.5

# Words whose scores a task remembers.
REMEMBERED = 150_000

# ASCII letters and digits in lower case, other ASCII characters as spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

SCORED = "evidence double, passages array<struct<first_word:int,words:int,evidence:double>>"


@dataclass
class ToxicityModel:
    """``weights`` by feature bucket; ``decay`` and ``scale`` of chance scores; evidence to probability by a logistic curve."""

    weights: np.ndarray
    decay: float
    scale: float
    intercept: float = 0.0
    slope: float = 1.0


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(WORD_BYTES).split()


def features(word: bytes) -> list[int]:
    """Buckets of a word and of its beginnings, which catch inflected and compound forms."""
    return [hash_bucket(part) for part in {word, word[:6] + b"*", word[:5] + b"*", word[:4] + b"*"}]


def hash_bucket(part: bytes) -> int:
    import xxhash
    return xxhash.xxh64_intdigest(part) % BUCKETS


def labelled_sample(labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows ``labelled_id, toxic`` with a label, the same ones on every run."""
    return (labels.where("doc_id is not null and toxic is not null")
            .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(size))


def count_features(examples: DataFrame) -> np.ndarray:
    """How often each bucket occurs in clean (row 0) and in toxic texts (row 1)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                for word, n in Counter(w for text in texts for w in words_of(text)).items():
                    totals[int(toxic > 0), features(word)] += n
        toxic, bucket = np.nonzero(totals)
        yield pd.DataFrame({"toxic": toxic, "bucket": bucket, "n": totals[toxic, bucket]})

    counts = np.zeros((2, BUCKETS))
    rows = (examples.select("toxic", "text").mapInPandas(count, "toxic long, bucket long, n long")
            .groupBy("toxic", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[rows["toxic"].to_numpy(int), rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(float)
    return counts


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket in toxic against clean text, shrunk towards zero by their own uncertainty."""
    smoothed = counts + PRIOR
    totals = smoothed.sum(axis=1, keepdims=True)
    clean, toxic = np.log(smoothed) - np.log(totals - smoothed)
    error = np.sqrt((1 / smoothed).sum(axis=0))
    delta = toxic - clean
    return np.sign(delta) * np.maximum(0.0, np.abs(delta) - SHRINKAGE * error)


def chance_decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root x of sum(share * exp(x * score)) = 1: how fast chance maxima thin out."""
    if not ((scores > 0) & (shares > 0)).any():
        return 1.0
    low, high = 0.0, 1.0
    value = lambda x: float((shares * np.exp(np.minimum(x * scores, 700))).sum())
    while value(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 1 else (low, middle)
    return high


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs as (first, end, score), in time linear in the length (Ruzzo and Tompa, 1999)."""
    running = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, last run with a smaller sum before
    for at in np.flatnonzero(scores > 0).tolist():
        first, end, before, after = at, at + 1, float(running[at]), float(running[at + 1])
        lower = len(kept) - 1
        while True:
            while lower >= 0 and kept[lower][2] >= before:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][3] >= after:
                break
            first, before = kept[lower][0], kept[lower][2]
            del kept[lower:]
            lower -= 1
        kept.append((first, end, before, after, lower))
    return [(first, end, after - before) for first, end, before, after, _ in kept]


class Scorer:
    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def word_score(self, word: bytes) -> float:
        """The most telling of the word's features, less the cost of a word."""
        score = self.known.get(word)
        if score is None:
            weights = self.model.weights[features(word)]
            score = float(weights[np.abs(weights).argmax()]) - WORD_COST
            if len(self.known) < REMEMBERED:
                self.known[word] = score
        return score

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Total evidence and the significant passages: (first word, words, evidence).

        Among ``n`` words, chance gives ``scale * n * exp(-decay * score)``
        runs of at least that score; evidence is minus the logarithm of this.
        """
        words = words_of(text)
        scores = np.fromiter(map(self.word_score, words), float, len(words))
        expected = math.log(max(self.model.scale * len(words), 1e-9))
        found = [(first, end - first, self.model.decay * score - expected) for first, end, score in maximal_segments(scores)]
        found = [passage for passage in found if passage[2] > 0]
        return sum(e for _, _, e in found), found


def with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a struct ``scored``: the evidence in the whole text and its toxic passages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SCORED)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.evidence(text) for text in batch]
            yield pd.DataFrame({
                "evidence": [total for total, _ in found],
                "passages": [[{"first_word": a, "words": n, "evidence": e} for a, n, e in passages] for _, passages in found]})

    return docs.withColumn("scored", score("text"))


def fit_logistic(evidence: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of P(toxic) by evidence, with a weak pull towards zero (Newton's method)."""
    x = np.stack([np.ones_like(evidence), evidence])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        gradient = x @ (rows * (toxic - p)) - 0.1 * beta
        beta = beta + np.linalg.solve((x * rows * p * (1 - p)) @ x.T + 0.1 * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = 50_000) -> ToxicityModel:
    """Learn from at most ``sample`` labelled rows of ``docs``.

    Four fifths of them give the words' log-odds, the rest the curve from
    evidence to probability, so that the curve is not fitted to words seen in
    the very same texts.  Only bucket counts and binned evidence reach the
    driver.  Without labels, every text scores one half.
    """
    chosen = F.broadcast(labelled_sample(labels, sample))
    examples = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5))
    counts = count_features(examples.where(part > 0))
    weights = log_odds(counts)
    shares = counts[0] / max(1.0, counts[0].sum())
    model = ToxicityModel(weights, chance_decay(weights - WORD_COST, shares), 1.0)
    binned = (with_evidence(examples.where(part == 0), model)
              .groupBy(F.least(F.round(F.col("scored.evidence") * 2) / 2, F.lit(100.0)).alias("evidence"), (F.col("toxic") > 0).cast("int").alias("toxic"))
              .count().toPandas())
    if len(binned):
        model.intercept, model.slope = fit_logistic(*(binned[c].to_numpy(float) for c in ("evidence", "toxic", "count")))
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (the probability that a text is toxic) and ``toxic_passages``.

    Whole texts are read, one by one.  Null and empty texts have no evidence
    and get the lowest probability.  All rows and columns stay; columns of
    these names are replaced.
    """
    line = F.lit(model.intercept) + F.lit(model.slope) * F.least(F.col("scored.evidence"), F.lit(100.0))
    return (with_evidence(docs, model)
            .withColumns({"toxicity": 1 / (1 + F.exp(-line)), "toxic_passages": F.col("scored.passages")}).drop("scored"))
