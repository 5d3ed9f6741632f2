"""Spelling variants of words, found with FM-indexes that allow one error."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.groups import meeting_groups, task_key
from reelscope.llm.storage import saved

# Latin letters with and without accents.
LETTERS = r"A-Za-z\u00C0-\u00FF"

# Both halves of a word of this length have as many letters as words must share to meet in an index.
SHARED_LETTERS = 3

# Larger groups of words that share a beginning are cut into parts of this size, and a task indexes about so many words.
PART_WORDS, TASK_WORDS = 1 << 14, 1 << 15

# Words searched at a time.
SLICE = 1 << 12


def expanded(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner and the value of every number in the ranges ``starts`` to ``starts + sizes``."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]


class BeginningsIndex:
    """An FM-index over words written backwards, which extends a match letter by letter to the right.

    A state is an interval of ranks among all beginnings of words, sorted by
    their last letter first.  Every word ends with a delimiter, letter 0.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters`` are the words' letters in a row, numbered from 1."""
        ends = np.cumsum(lengths + 1)
        self.words = len(lengths)
        # Place p stands for the beginning of a word before letter p; its first place is the empty beginning.
        text = np.zeros(ends[-1], np.int64)
        first = ends - lengths - 1
        owner, place = expanded(first, lengths)
        text[place] = letters  # The letter that follows a beginning, 0 after the last one.
        last = np.zeros(len(text), np.int64)
        last[place + 1] = letters  # The letter that a beginning ends with, 0 for the empty one.
        start = np.repeat(first, lengths + 1)
        rank, step = last, 1
        while True:  # Prefix doubling: beginnings are told apart by twice as many letters each time.
            before = np.arange(len(text)) - step
            rest = np.where(before >= start, rank[np.maximum(before, 0)] + 1, 0)
            names, rank_now = np.unique(rank * (len(text) + 2) + rest, return_inverse=True)
            if step > lengths.max(initial=0):
                break
            rank, step = rank_now, step * 2
        order = np.argsort(rank_now, kind="stable")
        self.size = len(text) + 1
        self.next = text[order]
        # Sorted by letter, then by rank: the place of a letter and a rank is the rank after that letter.
        self.steps = np.sort(self.next * self.size + np.arange(len(text)))
        self.owner = np.repeat(np.arange(self.words), lengths + 1)[order]
        self.letters = np.unique(letters)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Owner and letter of everything that may follow the intervals."""
        wide = high - low > len(self.letters)
        owner, rank = expanded(low[~wide], (high - low)[~wide])
        narrow = np.unique(np.flatnonzero(~wide)[owner] * (self.letters.max(initial=0) + 1) + self.next[rank])
        owner, letter = np.divmod(narrow, self.letters.max(initial=0) + 1)
        owner = np.concatenate([owner[letter > 0], np.repeat(np.flatnonzero(wide), len(self.letters))])
        return owner, np.concatenate([letter[letter > 0], np.tile(self.letters, wide.sum())])

    def complete(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Owner and word of every interval that a whole word ends in."""
        start, end = np.searchsorted(self.steps, low), np.searchsorted(self.steps, high)
        owner, place = expanded(start, np.minimum(end, self.words) - np.minimum(start, self.words))
        return owner, self.owner[self.steps[place]]


def one_error(index: BeginningsIndex, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, exact: np.ndarray,
              spare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and word of all pairs where the word is the query with one letter left out or replaced by one of a higher number.

    The error lies after the first ``exact`` letters of the query.  Only letters marked in ``spare`` are left out.
    """
    query = np.arange(len(starts))
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.words)
    found = []
    for place in range(lengths.max(initial=0)):
        # All before this place matched.  Here the error may be, and the rest must match.
        inside = place < lengths[query]
        query, low, high = query[inside], low[inside], high[inside]
        letter = letters[starts[query] + place]
        open_ = np.flatnonzero(place >= exact[query])
        owner, other = index.following(low[open_], high[open_])
        at = open_[owner]
        at, other = at[other > letter[at]], other[other > letter[at]]
        left_out = open_[spare[starts[query[open_]] + place]]
        states = [np.concatenate(parts) for parts in zip((query[at], *index.extend(other, low[at], high[at])),
                                                         (query[left_out], low[left_out], high[left_out]))]
        found.append(matched_rest(index, letters, starts, lengths, place + 1, *states))
        low, high = index.extend(letter, low, high)
        alive = low < high
        query, low, high = query[alive], low[alive], high[alive]
    return tuple(np.concatenate(side) for side in zip(*found))


def matched_rest(index: BeginningsIndex, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, place: int,
                 query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extend each state by the query's letters from ``place`` to its end; the query and the word of those that reach one."""
    queries, words = [query[:0]], [query[:0]]
    while len(query):
        alive = low < high
        query, low, high = query[alive], low[alive], high[alive]
        done = place == lengths[query]
        owner, word = index.complete(low[done], high[done])
        queries.append(query[done][owner])
        words.append(word)
        query, low, high = query[~done], low[~done], high[~done]
        low, high = index.extend(letters[starts[query] + place], low, high)
        place += 1
    return np.concatenate(queries), np.concatenate(words)


def near_pairs(words: list[str], backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct ``words`` that share the first half and differ by one letter in the second.

    With ``backwards``, the last half is shared and the error lies in the first.
    Each pair comes once, in either order, and in one of the two directions only.
    """
    texts = [w[::-1] for w in words] if backwards else words
    names, letters = np.unique(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), return_inverse=True)
    letters, lengths = letters + 1, np.array([len(w) for w in words])
    index, starts = BeginningsIndex(letters, lengths), np.cumsum(lengths) - lengths
    exact = lengths - lengths // 2 if backwards else lengths // 2
    # Leaving out any letter of a run of equal ones gives the same word, so only the run's last one is left out, as the word is read forwards.
    spare = np.ones(len(letters), bool)
    differs = letters[1:] != letters[:-1]
    if backwards:
        spare[1:] = differs
        spare[starts] = True
    else:
        spare[:-1] = differs
        spare[starts + lengths - 1] = True
    found = []
    for first in range(0, len(words), SLICE):
        part = slice(first, first + SLICE)
        query, word = one_error(index, letters, starts[part], lengths[part], exact[part], spare)
        found.append((query + first, word))
    return tuple(np.concatenate(side) for side in zip(*found))


def link_words(rows: pd.DataFrame) -> pd.DataFrame:
    """``word, n_near, form, form_n``: how many near words each word has among those of a task, and the most used of them.

    Two words meet as near ones in a single group of a single task, so the numbers of several tasks add up.
    """
    found = []
    for (backwards, low, high), group in rows.groupby(["backwards", "low", "high"]):
        group = group.drop_duplicates("word").sort_values("word")
        words, n, part = group["word"].to_numpy(), group["n"].to_numpy(), group["part"].to_numpy()
        one, other = near_pairs(words.tolist(), backwards)
        here = (part[one] != part[other]) | (low == high)  # Words of the same part meet where low is high.
        one, other = np.concatenate([one[here], other[here]]), np.concatenate([other[here], one[here]])
        order = np.lexsort((other, -n[other], one))
        word, first, near = np.unique(one[order], return_index=True, return_counts=True)
        form = other[order][first]
        found.append(pd.DataFrame({"word": words[word], "n_near": near, "form": words[form], "form_n": n[form]}))
    return pd.concat(found)


def word_runs(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, word``: every run of ``least`` or more Latin letters in the texts, with A to Z in lower case."""
    run = F.explode(F.regexp_extract_all("text", F.lit(rf"[{LETTERS}]{{{least},}}"), F.lit(0)))
    return docs.select("doc_id", run.alias("run")).select("doc_id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word of ``forms`` (``word, form``) ends.

    Forms are more frequent by a fixed factor at each step, so chains are short,
    and each turn doubles the steps taken.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not moved.where("moved").take(1):
            return roots
        roots = moved.drop("moved")


def spelling_variants(counts: DataFrame, factor: int) -> DataFrame:
    """Name for each word the far more frequent word that it is one letter away from.

    ``counts`` has distinct ``word`` of ``2 * SHARED_LETTERS`` letters or more and
    its number of uses ``n``.  Returns ``word, form, root, n, n_near, form_n``.
    Near words differ by one inserted, deleted or replaced code point, and
    ``n_near`` counts them.  ``form`` is the near word with the most uses (ties:
    the first in code-point order) if it has ``factor`` times as many as the
    word, else null.  ``root`` follows forms to the last one.  Null and shorter
    words are left out, and other columns are ignored.

    One error leaves one half of a word intact.  So words that share their
    first or their last letters are indexed together, and each looks for
    others with the error in the other half.
    """
    words = saved(counts.where(F.length("word") >= 2 * SHARED_LETTERS).select("word", F.col("n").cast("long").alias("n")))
    sides = F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.left("word", F.lit(SHARED_LETTERS)).alias("shared")),
                              F.struct(F.lit(True).alias("backwards"), F.right("word", F.lit(SHARED_LETTERS)).alias("shared"))))
    placed = words.select("word", "n", sides.alias("side")).select("word", "n", "side.*", F.xxhash64("side").alias("place"))
    task = task_key(2 * words.count(), TASK_WORDS, "place", "low", "high").alias("task")
    dealt = meeting_groups(placed, "place", "word", PART_WORDS).select("word", "n", "backwards", "part", "low", "high", task)
    linked = dealt.groupBy("task").applyInPandas(link_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    near = linked.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.order") >= factor * F.col("n"), F.col("best.form"))
    named = saved(words.join(near, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form.isNotNull(), -F.col("best.order")).alias("form_n")))
    roots = last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
