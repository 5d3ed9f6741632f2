"""Sampled, reproducible SentencePiece segmentations that decode to the original text."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts sampled together, and the most units whose lattices a task remembers.
TEXTS = 256
REMEMBERED = 80_000

# A unit is a run of spaces and the characters up to the next space or line end.
# No piece of a SentencePiece vocabulary reaches from one unit into the next.
UNIT = re.compile(rb" *[^ \n]+|\n| +")


class PieceLattice:
    """All segmentations of a text into vocabulary pieces, weighted by the pieces' ranks.

    The r-th best piece of the model file weighs ``r ** -sharpness``, so a
    segmentation into few, common pieces is likelier.  Characters that no piece
    holds become byte pieces.  States are byte positions inside a unit; each
    state's incoming arcs carry the probabilities of the last piece before it.
    """

    def __init__(self, path: str, sharpness: float):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.surface = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in plain}
        self.surface |= {i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) for i in ids if model.is_byte(i)}
        ranked = sorted(plain, key=model.get_score, reverse=True)
        weights = {i: -sharpness * math.log(rank + 1) for rank, i in enumerate(ranked)}
        self.tables = []
        for width in sorted({len(self.surface[i]) for i in plain}):
            ids = np.array([i for i in plain if len(self.surface[i]) == width])
            keys = running_hashes(np.frombuffer(b"".join(self.surface[i] for i in ids), np.uint8), width)[::width]
            order = np.argsort(keys)
            self.tables.append((width, keys[order], ids[order], np.array([weights[i] for i in ids])[order]))
        self.byte_ids = np.zeros(256, np.int64)
        for i, surface in self.surface.items():
            if model.is_byte(i):
                self.byte_ids[surface[0]] = i
        self.byte_weight = -sharpness * math.log(len(ranked) + 1)
        self.last_state: dict[bytes, int] = {}
        # By state: its first arc.  By arc: the share of the state's weight up to and with it, its piece, the state before.
        self.table = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int32), np.empty(0, np.int64)

    def arcs(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces inside units: first byte, width, log weight and id.  ``left``: bytes up to the unit's end."""
        character = np.cumsum(data & 0xC0 != 0x80) - 1
        width_of = np.bincount(character, minlength=1)
        spelled = np.zeros(len(width_of), bool)
        hashes, done, found = np.zeros(len(data), np.uint64), 0, []
        for width, keys, ids, weights in self.tables:
            hashes, done = running_hashes(data, width, hashes, done), width
            at = np.flatnonzero(left >= width)
            place = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
            same = keys[place] == hashes[at]
            at, place = at[same], place[same]
            spelled[character[at[width_of[character[at]] == width]]] = True
            found.append((at, np.full(len(at), width), weights[place], ids[place]))
        at = np.flatnonzero(~spelled[character])
        found.append((at, np.ones(len(at), np.int64), np.full(len(at), self.byte_weight), self.byte_ids[data[at]]))
        return tuple(map(np.concatenate, zip(*found)))

    def filter_forward(self, units: list[bytes]) -> tuple[dict[bytes, int], tuple[np.ndarray, ...]]:
        """Sum the weights of all ways to reach each state of new units; add their arcs' probabilities to the table."""
        if not units:
            return {}, self.table
        states, arcs = len(self.table[0]), len(self.table[1])
        data = np.frombuffer(b"".join(units), np.uint8)
        sizes = np.array([len(unit) for unit in units])
        ends = np.cumsum(sizes)
        unit = np.repeat(np.arange(len(units)), sizes)
        begin, width, weight, piece = self.arcs(data, ends[unit] - np.arange(len(data)))
        source = begin + unit[begin]  # Each unit has one state more than bytes.
        position = begin + width - (ends - sizes)[unit[begin]]
        order = np.lexsort((source + width, position))
        source, target, weight, piece, position = source[order], (source + width)[order], weight[order], piece[order], position[order]
        reached = np.zeros(len(data) + len(units))
        # All units advance together, one byte position at a time.
        steps = np.flatnonzero(np.diff(position, prepend=0, append=0))
        for low, high in zip(steps, steps[1:]):
            first = np.flatnonzero(np.diff(target[low:high], prepend=-1))
            reached[target[low:high][first]] = np.logaddexp.reduceat(reached[source[low:high]] + weight[low:high], first)
        share = np.exp(reached[source] + weight - reached[target])
        order = np.argsort(target, kind="stable")
        source, target, piece, running = source[order], target[order], piece[order], np.cumsum(share[order])
        first = np.flatnonzero(np.diff(target, prepend=-1))
        base = np.repeat((running - share[order])[first], np.diff(first, append=len(target)))
        share = np.clip(running - base, 0.0, 1.0)
        share[np.append(first[1:], len(target)) - 1] = 1.0
        starts = np.zeros(len(reached), bool)
        starts[ends - sizes + np.arange(len(units))] = True
        before = np.where(starts[source], -1, source + states)
        first_arc = np.zeros(len(reached), np.int64)
        first_arc[target[first]] = first + arcs
        last = dict(zip(units, (states + ends + np.arange(len(units))).tolist()))
        return last, tuple(map(np.concatenate, zip(self.table, (first_arc, share, piece.astype(np.int32), before))))

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """One segmentation of each text, drawn backwards from its lattice by numbers that depend on its key alone."""
        units = [UNIT.findall(b" " + text.encode()) for text in texts]
        new = list({unit for text in units for unit in text if unit not in self.last_state})
        last, table = self.filter_forward(new)
        if len(self.last_state) < REMEMBERED:
            self.last_state |= last
            self.table = table
        known, (first_arc, until, piece, before) = self.last_state, table
        counts = np.array([len(text) for text in units])
        state = np.fromiter((known[u] if u in known else last[u] for text in units for u in text), np.int64, counts.sum())
        ordinal = np.arange(len(state)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = scrambled(np.repeat(scrambled(keys.astype(np.uint64)), counts) + ordinal.astype(np.uint64))
        active, drawn = np.arange(len(state)), []
        while len(active):
            number = (scrambled(seeds[active] + np.uint64(len(drawn))) >> np.uint64(11)) * 2.0 ** -53
            arc, above = first_arc[state[active]], np.arange(len(active))
            while len(above := above[until[arc[above]] <= number[above]]):
                arc[above] += 1
            drawn.append((active, piece[arc]))
            state[active] = before[arc]
            active = active[state[active] >= 0]
        lengths = np.zeros(len(state), np.int64)
        for step, (unit, _) in enumerate(drawn, 1):
            lengths[unit] = step
        ends = np.cumsum(lengths)
        ids = np.empty(ends[-1] if len(ends) else 0, np.int32)
        for step, (unit, chosen) in enumerate(drawn, 1):
            ids[ends[unit] - step] = chosen
        return np.split(ids, np.concatenate([[0], ends])[np.cumsum(counts)][:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, without the space that encoding puts in front."""
        return b"".join(map(self.surface.__getitem__, ids.tolist()))[1:].decode()


def running_hashes(data: np.ndarray, width: int, hashes: np.ndarray | None = None, done: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position on, continued from hashes of ``done`` bytes."""
    hashes = np.zeros(len(data), np.uint64) if hashes is None else hashes
    for offset in range(done, width):
        following = np.zeros(len(data), np.uint64)
        following[:max(0, len(data) - offset)] = data[offset:]
        hashes = hashes * np.uint64(0x100000001B3) + following + np.uint64(1)
    return hashes


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly, so that neighbouring inputs give unrelated outputs (SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def piece_lattice(path: str, sharpness: float) -> PieceLattice:
    return PieceLattice(path, sharpness)


def decoded_text(pieces: Column, model: str) -> Column:
    """The text of an array of piece ids, null for null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = piece_lattice(model, 1.0)
        for batch in batches:
            yield batch.map(lattice.decode, na_action="ignore")

    return decode(pieces)


def segment_documents(docs: DataFrame, model: str, sharpness: float = 1.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, pieces, n_pieces, lossless`` for every row of ``docs``.

    ``pieces`` is one sampled segmentation of the whole text and ``lossless``
    tells whether it decodes to exactly that text.  The sample depends on the
    text and on ``doc_id``, not on the partition or batch of the row, so
    repeated rows get equal segmentations.  Null texts count as empty, and an
    empty text is one space piece.  Rows with a null ``doc_id`` are sampled as
    if it were zero.  Columns named in ``keep`` follow the others; the rest are ignored.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model, sharpness)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(start, TEXTS)
                texts = rows.column("text").to_pylist()
                found = lattice.sample(texts, rows.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "pieces": pa.array(found, pa.list_(pa.int32())),
                    "n_pieces": pa.array([len(ids) for ids in found], pa.int32()),
                    "lossless": pa.array([lattice.decode(ids) == text for ids, text in zip(found, texts)]),
                    **{name: rows.column(name) for name in keep},
                })

    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *keep)
            .mapInArrow(segment, f"doc_id long, pieces array<int>, n_pieces int, lossless boolean{kept}"))
