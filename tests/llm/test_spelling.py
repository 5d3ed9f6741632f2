"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from reelscope.llm import jobs, spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int], factor: int) -> dict:
    near = {w: [v for v in counts if v != w and one_apart(v, w)] for w in counts}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= factor * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


@pytest.mark.parametrize("part_words", [1 << 14, 20])
def test_variants_match_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling, "TASK_WORDS", 200)
    monkeypatch.setattr(spelling, "SLICE", 32)
    pick = random.Random(3)
    counts = {"".join(pick.choice(letters) for _ in range(pick.randint(6, 9))): pick.choice([1, 2, 30, 400, 9000])
              for letters in ("ab", "abcé") for _ in range(150)}
    counts |= {"aaaaaaa": 5, "aaaaaaaa": 60, "aaaaaaaaa": 700, "x" * 3000: 1, "x" * 3001: 40}
    rows = [(w, n, 1, "one") for w, n in counts.items()] + [(None, 4, 1, "one"), ("short", 9, 1, "one"), ("", 9, 1, "one")]
    frame = spark.createDataFrame(rows, "word string, n int, place int, shared string")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(frame, 10).collect()}
    assert found == expected(counts, 10)
    assert spelling.spelling_variants(frame.limit(0), 10).count() == 0


def test_each_near_pair_is_found_once():
    pick = random.Random(5)
    words = sorted({"".join(pick.choice("abc") for _ in range(pick.randint(6, 9))) for _ in range(300)} | {"aaaaaa", "aaaaaaa", "baaaaaab", "baaaaaaab"})
    found = [tuple(sorted((words[a], words[b]))) for backwards in (False, True) for a, b in zip(*spelling.near_pairs(words, backwards))]
    assert sorted(found) == [(a, b) for a in words for b in words if a < b and one_apart(a, b)]


def test_words_are_runs_of_latin_letters(spark, odd_documents):
    docs = spark.createDataFrame([(1, "Wonderful-ÉCLAIRS o'clockwork naïveté2seventh short"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.word_runs(docs, 7).collect()] == ["wonderful", "ÉclairS".replace("S", "s"), "clockwork", "naïveté", "seventh"]
    assert spelling.word_runs(odd_documents, 7).where("word is null").count() == 0


def test_document_spellings_name_the_common_form(spark, data_root):
    words = Counter(w for w in ["together"] * 30 + ["togethr"] * 2 + ["apples"] * 90 + ["lonelyword"] for _ in range(1))
    rows = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)], "word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in jobs.rare_spellings(rows).collect()}
    assert found == {"together": (None, "together", 30, 1, None), "togethr": ("together", "together", 2, 1, 30)}
    assert jobs.document_spellings(spark, f"{data_root}/sf0.001").columns == ["word", "form", "root", "n", "n_near", "form_n"]
