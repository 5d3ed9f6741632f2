"""Passages that several documents share, found by MinHash banding of paragraphs and by repeated word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components
from reelscope.llm.groups import meeting_groups, task_key
from reelscope.llm.storage import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A pair of paragraphs as similar as SIMILARITY shares a band with probability 1 - (1 - 0.8**3)**10 = 0.999.
BANDS, BAND_ROWS = 10, 3

# Larger buckets of a band are compared in parts of this size, and a task gets about so many paragraphs.
PART_PARAGRAPHS, TASK_PARAGRAPHS = 1024, 4096

BASE = 0x9E3779B97F4A7C15  # An odd number, so that its powers have inverses modulo 2**64.


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that each bit depends on all of them."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA0761D6478BD642F)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(32))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    steps = np.ones((2, size), np.uint64)
    steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(steps, axis=1))


def hashed_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, whatever its case, and the numbers of the words that begin a paragraph.

    A paragraph ends at an empty line, or at a line's end that is the end of a
    sentence.  So wrapped lines stay together.
    """
    letters = np.frombuffer(text.lower().encode(), np.uint8)
    inside = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    power, inverse = (p[:len(letters)] for p in powers(1 << max(16, len(letters).bit_length())))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((letters + np.uint64(1)) * power)])
    words = mixed((sums[end] - sums[start]) * inverse[start])
    lines = np.concatenate([[0], np.cumsum(letters == 10)])
    breaks = lines[start[1:]] - lines[end[:-1]]
    closed = np.isin(letters[end[:-1] - 1], np.frombuffer(b".!?:;\"')", np.uint8))
    return words, np.append(0, np.flatnonzero((breaks > 1) | ((breaks == 1) & closed)) + 1)[:len(words)]


def hashed_runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words."""
    if len(words) < width:
        return words[:0]
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + words[i:len(total) + i]
    return mixed(total)


def anchored_windows(words: np.ndarray, width: int, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of some windows of ``width`` words, at least one of every ``spread`` in a row.

    The words alone decide which ones, so texts that share ``width + spread - 1``
    words in a row share a window.
    """
    marks = hashed_runs(words, SHINGLE_WORDS)[:max(0, len(words) - width + 1)]
    if not len(marks):
        return np.empty(0, np.int64), words[:0]
    groups = np.lib.stride_tricks.sliding_window_view(marks, min(spread, len(marks)))
    first = np.unique(groups.argmin(axis=1) + np.arange(len(groups)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(1 << max(16, len(words).bit_length()))[0][:len(words)])])
    return first, mixed((sums[first + width] - sums[first]) * powers(1 << max(16, len(words).bit_length()))[1][first])


def banded_paragraphs(words: np.ndarray, starts: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words, hash and band keys of each paragraph of ``least_words`` or more."""
    ends = np.append(starts[1:], len(words))
    long = ends - starts >= least_words
    first, size = starts[long], (ends - starts)[long]
    if not len(first):
        return first, size, words[:0], np.empty((0, BANDS), np.uint64)
    marks = np.append(hashed_runs(words, SHINGLE_WORDS), np.uint64(0))
    cuts = np.stack([first, first + size - SHINGLE_WORDS + 1], axis=1).ravel()
    bands = []
    for factors in np.random.default_rng(11).integers(1, 1 << 62, (BANDS, BAND_ROWS), np.uint64):
        minima = [np.minimum.reduceat(mixed(marks * (f * np.uint64(2) + np.uint64(1))), cuts)[::2] for f in factors]
        bands.append(mixed(sum(m * f for m, f in zip(minima, factors))))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(marks))])
    return first, size, mixed(sums[cuts[1::2]] - sums[cuts[::2]] + size.astype(np.uint64)), np.stack(bands, axis=1)


def sketches(docs: DataFrame, window: int, spread: int, least_words: int) -> DataFrame:
    """``doc_id, first_word, words, key, bands`` of word windows (``bands`` is null) and of paragraphs."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words, starts = hashed_words(text)
                first, key = anchored_windows(words, window, spread)
                parts.append((np.full(len(first), doc_id), first, np.full(len(first), window), key, [None] * len(first)))
                first, size, key, bands = banded_paragraphs(words, starts, least_words)
                parts.append((np.full(len(first), doc_id), first, size, key, list(bands.view(np.int64))))
            if parts:
                doc_id, first, size, key, bands = zip(*parts)
                yield pd.DataFrame({"doc_id": np.concatenate(doc_id), "first_word": np.concatenate(first), "words": np.concatenate(size),
                                    "key": np.concatenate(key).view(np.int64), "bands": pd.Series([b for part in bands for b in part], dtype=object)})

    return docs.mapInPandas(sketch, "doc_id long, first_word int, words int, key long, bands array<long>")


def with_shingles(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``key, shingles`` of the paragraphs at ``places`` (``key, doc_id, first_word, words``)."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, wanted in zip(batch["text"], batch["places"]):
                marks = hashed_runs(hashed_words(text)[0], SHINGLE_WORDS).view(np.int64)
                found += [(p["key"], np.unique(marks[p["first_word"]:p["first_word"] + p["words"] - SHINGLE_WORDS + 1])) for p in wanted]
            yield pd.DataFrame({"key": [key for key, _ in found], "shingles": pd.Series([marks for _, marks in found], dtype=object)})

    wanted = written(places.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "words", "key")).alias("places")))
    return docs.join(wanted, "doc_id").select("text", "places").mapInPandas(shingles, "key long, shingles array<long>").dropDuplicates(["key"])


def joining_links(sets: list[np.ndarray], components: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of ``components`` to be joined, as two of their shingle sets are similar; none that follows from the others."""
    size = np.array([len(s) for s in sets])
    names, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    holders = np.split(np.repeat(np.arange(len(sets)), size)[order], np.cumsum(np.bincount(column, minlength=len(names)))[:-1])
    columns = np.split(column, np.cumsum(size)[:-1])
    found, joined = [], components.copy()
    # Two sets of different components are not both in the largest one, so its sets need not be looked up.
    values, counts = np.unique(components, return_counts=True)
    for i in np.flatnonzero(components != values[counts.argmax()]):
        shared = np.bincount(np.concatenate([holders[c] for c in columns[i]]), minlength=len(sets))
        near = (shared >= SIMILARITY * (size[i] + size - shared)) & (joined != joined[i])
        if near.any():
            others = np.unique(joined[near])
            found += [(joined[i], other) for other in others]
            joined[np.isin(joined, others)] = joined[i]
    return found


def link_buckets(rows: pd.DataFrame) -> pd.DataFrame:
    """``id, to``: links between the components of similar paragraphs that lie in the same bucket."""
    found = []
    for _, places in rows.groupby(["band", "low", "high"]).indices.items():
        components = rows["component_id"].to_numpy()[places]
        if (components != components[0]).any():
            found += joining_links([rows["shingles"].iat[i] for i in places], components)
    return pd.DataFrame(found, columns=["id", "to"], dtype="int64")


def similar_paragraphs(docs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """``key, component_id`` for the paragraphs that are similar to another one, directly or through others.

    All paragraphs of a band's bucket are compared, unless they are joined
    already.  First, each one is compared with one member, another one in each
    band, which joins most copies of a passage without comparing their pairs.
    The buckets that still hold several components are then compared in full,
    in groups of bounded size.  Equal paragraphs have the same key and are
    compared once.
    """
    place = F.min(F.struct("doc_id", "first_word", "words", "bands")).alias("place")
    distinct = paragraphs.groupBy("key").agg(place).select("key", "place.*")
    banded = written(distinct.select("key", F.explode("bands").alias("band")))
    chosen = (banded.groupBy("band").agg(F.count("*").alias("members"), F.min(F.struct(F.xxhash64("band", "key"), "key"))["key"].alias("to"))
              .where("members > 1"))
    met = written(banded.join(chosen, "band"))
    pairs = written(met.where("key != to").select("key", "to").distinct())
    needed = pairs.select("key").union(pairs.select("to")).distinct()
    sets = written(with_shingles(docs, distinct.drop("bands").join(needed, "key")))
    shared = F.size(F.array_intersect("shingles", "others"))
    links = (pairs.join(sets, "key").join(sets.select(F.col("key").alias("to"), F.col("shingles").alias("others")), "to")
             .where(shared >= SIMILARITY * (F.size("shingles") + F.size("others") - shared)))
    joined = connected_components(links.select(F.col("key").alias("id"), "to"))
    # Two members have been compared with each other.
    crowded = written(met.where("members > 2").select("band", "key").join(joined.withColumnRenamed("id", "key"), "key", "left")
                      .withColumn("component_id", F.coalesce("component_id", "key")))
    unjoined = written(crowded.groupBy("band").agg(F.min("component_id").alias("a"), F.max("component_id").alias("b")).where("a < b").select("band"))
    rest = written(crowded.join(unjoined, "band"))
    dealt = meeting_groups(rest, "band", "key", PART_PARAGRAPHS).join(sets, "key")
    more = (dealt.groupBy(task_key(rest.count(), TASK_PARAGRAPHS, "band", "low", "high"))
            .applyInPandas(link_buckets, "id long, to long"))
    return connected_components(joined.withColumnRenamed("component_id", "to").unionByName(more)).withColumnRenamed("id", "key")


def in_runs(places: DataFrame, gap: int, least_words: int) -> DataFrame:
    """Join places of a document that overlap or lie at most ``gap`` words apart to runs.

    Adds ``run``, ``run_start`` and ``run_end``, and leaves out runs whose places cover
    fewer than ``least_words``.
    """
    order = Window.partitionBy("doc_id").orderBy("first_word", "words")
    reached = F.max(F.col("first_word") + F.col("words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("first_word") + F.col("words")
    run = Window.partitionBy("doc_id", "run_no")
    return (places.withColumn("reached", F.coalesce(reached, F.lit(-gap - 1)))
            .withColumn("run_no", F.sum((F.col("first_word") > F.col("reached") + gap).cast("int")).over(order))
            .withColumn("covered", F.sum(F.greatest(F.lit(0), end - F.greatest("first_word", "reached"))).over(run))
            .where(F.col("covered") >= least_words)
            .withColumn("run_start", F.min("first_word").over(run)).withColumn("run_end", F.max(end).over(run))
            .select("key", "doc_id", F.xxhash64("doc_id", "run_start").alias("run"), "run_start", "run_end"))


def shared_passages(docs: DataFrame, least_words: int = 34, window: int = 17, spread: int = 13) -> DataFrame:
    """Every passage that near-equally stands in several documents, and which copy stays.

    Returns ``doc_id, first_word, words, component_id, keep_doc_id, removed``,
    one row per copy; words are counted from 0 and parted by white space.
    Passages belong together if they share some of their words, directly or
    through others.  ``removed`` says that all shared parts of the passage also
    stand in documents with smaller ids, of which ``keep_doc_id`` is the first.
    Of each shared part, the copy in the document with the smallest id stays.
    Documents without such a passage give no row, nor do null or empty texts,
    repeats inside one document and rows without an id.  Repeated rows count
    once, and other columns are ignored.

    Two kinds of places are looked up in other documents.  Paragraphs are
    banded by MinHash and count as repeated if their five-word shingles have a
    Jaccard similarity of 0.8 or more.  Passages pasted into other text are
    found by windows of ``window`` words that their own words choose, one of
    every ``spread`` or more.  Places side by side make a passage if they cover
    ``least_words``.  By default, a run of 51 equal words is nearly always
    found, and one below 34 never.  The ends of a passage inside other text are
    reported up to ``spread`` words short.
    """
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    sketched = written(sketches(known, window, spread, least_words))
    paragraphs = sketched.where("bands is not null")
    near = similar_paragraphs(known, paragraphs)
    places = (sketched.where("bands is null").select("doc_id", "first_word", "words", "key")
              .unionByName(paragraphs.join(near, "key").select("doc_id", "first_word", "words", F.col("component_id").alias("key"))))
    # Tables of their own before the joins, so that Spark can split the rows of a place that very many documents share.
    repeated = written(places.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key"))
    runs = written(in_runs(places.join(repeated, "key", "left_semi"), 2 * spread, least_words))
    first = written(runs.groupBy("key").agg(F.min(F.struct("doc_id", "run")).alias("first"), F.max("doc_id").alias("last_doc_id"))
                    .where("first.doc_id < last_doc_id").select("key", F.col("first.doc_id").alias("keep_doc_id"), F.col("first.run").alias("to")))
    copies = written(runs.join(first, "key").groupBy("doc_id", "run", "run_start", "run_end", "keep_doc_id", "to").agg(F.count("*").alias("places")))
    components = connected_components(copies.select(F.col("run").alias("id"), "to"))
    return (copies.groupBy("doc_id", "run", "run_start", "run_end")
            .agg(F.min("keep_doc_id").alias("keep_doc_id"), F.bool_and(F.col("keep_doc_id") < F.col("doc_id")).alias("removed"))
            .join(components.withColumnRenamed("id", "run"), "run", "left")
            .select("doc_id", F.col("run_start").alias("first_word"), (F.col("run_end") - F.col("run_start")).alias("words"),
                    F.coalesce("component_id", "run").alias("component_id"), "keep_doc_id", "removed"))
