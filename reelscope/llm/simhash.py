"""Near-duplicate documents by SimHash fingerprints, found with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components
from reelscope.llm.storage import saved

BITS = 64
HASH_SEED = 42

# Shingles hashed at a time, which bounds the memory for a very long text.
SHINGLE_BLOCK = 1 << 15

# Codes in a leaf of a BK-tree, compared directly.
LEAF_CODES = 48

# Average number of fingerprints wanted in a shard at most, and in a task's group of shards.
SHARD_CODES = 20_000
GROUP_CODES = 10_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no words.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit
    is set if it is set in over half of the XXH64 values of the shingles.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        total = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashed = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    ones = np.zeros(BITS, np.int64)
    for done in range(0, total, SHINGLE_BLOCK):
        block = np.fromiter(hashed, "<u8", min(SHINGLE_BLOCK, total - done))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_key, code``: a hash and the SimHash of every row's whole text."""

    @F.pandas_udf("long")
    def code(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(text, shingle_words) for text in batch], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), code("text").alias("code"))


def bk_tree(codes: np.ndarray, members: np.ndarray):
    """A tree over ``codes[members]``: a leaf array, or a root and its children keyed by their distance to it."""
    if len(members) <= LEAF_CODES:
        return members
    root, rest = members[0], members[1:]
    distance = np.bitwise_count(codes[rest] ^ codes[root])
    return root, {int(edge): bk_tree(codes, rest[distance == edge]) for edge in np.unique(distance)}


def tree_matches(tree, codes: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, member) within ``radius`` bits, following only edges that can lead to one."""
    if isinstance(tree, np.ndarray):
        for start in range(0, len(queries), 4096):
            block = queries[start:start + 4096]
            query, member = np.nonzero(np.bitwise_count(codes[block, None] ^ codes[tree]) <= radius)
            yield block[query], tree[member]
        return
    root, children = tree
    distance = np.bitwise_count(codes[queries] ^ codes[root]).astype(np.int16)
    near = queries[distance <= radius]
    yield near, np.full(len(near), root)
    for edge, child in children.items():
        reached = queries[np.abs(distance - edge) <= radius]
        if len(reached):
            yield from tree_matches(child, codes, reached, radius)


def smallest_linked(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each code, the first position in its component of codes linked within ``radius`` bits.

    Pairs are merged as they are found, so a group of near copies costs no
    list of its pairs.
    """
    parent = np.arange(len(codes))
    for query, member in tree_matches(bk_tree(codes, parent.copy()), codes, parent.copy(), radius):
        a, b = parent[query], parent[member]
        apart = a != b
        if not apart.any():
            continue
        for pair in np.unique(np.minimum(a, b)[apart] * len(codes) + np.maximum(a, b)[apart]).tolist():
            low, high = divmod(pair, len(codes))
            while parent[low] != low:
                low = parent[low]
            while parent[high] != high:
                high = parent[high]
            parent[max(low, high)] = min(low, high)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent


def _bit_blocks(count: int) -> list[tuple[int, int]]:
    """``count`` runs of bits (first bit, width) that cover a fingerprint."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``id, to`` that connect all ``codes`` (``id, code``, codes distinct) within ``radius`` bits.

    Cut into ``radius + m`` blocks of bits, two such codes agree in at least
    ``m`` whole blocks.  Each code therefore goes to one shard for every choice
    of ``m`` blocks, and each shard searches its own BK-tree.  Trees grow with
    the corpus, so they are built where their shard is rather than broadcast.
    ``m`` rises with the number of codes to keep shards small; every ``m``
    finds the same pairs.
    """
    total = codes.count()
    agreeing = 1
    while total >> (BITS * agreeing // (radius + agreeing)) > SHARD_CODES:
        agreeing += 1
    tables = list(combinations(_bit_blocks(radius + agreeing), agreeing))
    keys = F.array(*(
        F.xxhash64(F.lit(number), *(F.shiftrightunsigned("code", low).bitwiseAND((1 << width) - 1) for low, width in table))
        for number, table in enumerate(tables)))
    groups = max(1, total * len(tables) // GROUP_CODES)

    def link_shards(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["shard", "id"])
        shards, ids = group["shard"].to_numpy(), group["id"].to_numpy()
        code = group["code"].to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.diff(shards)) + 1
        found = [(ids[:0], ids[:0])]
        for start, end in zip([0, *edges], [*edges, len(ids)]):
            if end - start > 1:
                first = smallest_linked(code[start:end], radius)
                linked = np.flatnonzero(first != np.arange(end - start))
                found.append((ids[start + linked], ids[start + first[linked]]))
        return pd.DataFrame({"id": np.concatenate([a for a, _ in found]), "to": np.concatenate([b for _, b in found])})

    return (codes.select("id", "code", F.explode(keys).alias("shard"))
            .groupBy(F.pmod("shard", F.lit(groups)))
            .applyInPandas(link_shards, "id long, to long"))


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_key`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows get the same component.  Rows with a null ``doc_id`` link like
    others, and a component without any id has a null one.  Other columns
    are ignored.
    """
    marked = saved(fingerprints(docs, shingle_words))
    classes = saved(marked.groupBy("code").agg(F.min("doc_id").alias("least_id")))
    components = connected_components(near_links(classes.select(F.col("code").alias("id"), "code"), radius))
    grouped = (classes.join(components.withColumnRenamed("id", "code"), "code", "left")
               .select("code", "least_id", F.coalesce("component_id", "code").alias("component")))
    # Saved before the join, so that Spark can split a component with very many fingerprints.
    named = saved(grouped.groupBy("component").agg(F.min("least_id").alias("component_id")))
    reached = grouped.join(named, "component").select("code", "component_id")
    return marked.join(reached, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id", "text_key")
