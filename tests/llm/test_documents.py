"""Per-document operators against plain computations on small and odd rows."""

import hashlib
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelscope.llm import exact_dedup, language, licenses, mixing, passages, pieces, simhash, token_counts, toxicity

SPACE = "[\x20\x09-\x0d]"


def test_exact_copies_match_brute_force(odd_documents):
    found = exact_dedup.copy_groups(odd_documents).collect()
    groups = {}
    for row in odd_documents.collect():
        digest = hashlib.sha256(re.sub(SPACE, "", row.text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(row.text or ""), row.doc_id))
    assert len(found) == odd_documents.count()
    for row in found:
        members = groups[row.text_sha256]
        best = min(members, key=lambda m: (m[0], m[1] is not None, m[1] or 0))[1]
        assert (row.keep_id, row.group_size, row.kept) == (best, len(members), row.doc_id == best)


def test_frequent_texts_are_grouped_like_others(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.concat(F.lit("t"), "id")).alias("text"))
    assert exact_dedup.frequent_digests(exact_dedup.text_digests(docs)).count() == 1
    found = exact_dedup.copy_groups(docs)
    assert found.where("kept").count() == 4001
    assert {(r.keep_id, r.group_size) for r in found.where("group_size > 1").select("keep_id", "group_size").distinct().collect()} == {(0, 2000)}


def test_simhash_is_the_bitwise_majority():
    text = "One two  three\nfour Five six seven Ünder"
    words = re.findall("[^\x20\x09-\x0d]+", text.replace("O", "o").replace("F", "f"))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text, 4) % 2**64 == expected
    assert simhash.simhash(None, 4) == simhash.simhash(" \n", 4) == 0
    assert simhash.simhash("Just two", 4) % 2**64 == xxhash.xxh64_intdigest(b"just two", 42)


def test_near_duplicates_of_odd_rows(odd_documents):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(odd_documents, 4, 4).collect()}
    zero = "0" * 16
    assert found[3, zero] == found[4, zero] == found[5, zero] == 3
    assert simhash.near_duplicates(odd_documents.limit(0), 4, 4).count() == 0


def test_mix_meets_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 7))").alias("text"),
        F.expr("case when id % 10 < 7 then 'big' when id % 10 < 9 then 'mid' end").alias("source"))
    rows = mixing.mix(docs, [1, 2, 3], 3).collect()
    assert len(rows) == 3000 and all(r.taken <= 3 * r["size"] for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in rows}
    total = sum(size for size, _ in targets.values())
    # By weight: big 1/6, mid 2/6, null 3/6, but null stops at three times its size and the rest is shared 1 to 2.
    rest = total - 3 * targets[None][0]
    assert targets[None][1] == pytest.approx(3 * targets[None][0])
    assert targets["mid"][1] == pytest.approx(min(3 * targets["mid"][0], rest * 2 / 3))
    assert sum(target for _, target in targets.values()) == pytest.approx(total)
    for source, (_, target) in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 6
    assert all(0 <= p <= 1 for r in rows for p in r.positions)


def test_mix_of_odd_and_empty_tables(odd_documents):
    assert mixing.mix(odd_documents, [1, 2, 3], 3).count() == odd_documents.count()
    assert mixing.mix(odd_documents.limit(0), [1, 2, 3], 3).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(odd_documents, tokenizers, name, monkeypatch):
    counter = token_counts.TokenCounter(f"{tokenizers}/{name}")
    texts = [r.text or "" for r in odd_documents.select("text").collect()] + ["x" * 3000, "a b" + " " * 3000 + "c d"]
    expected = counter.lengths(texts)
    assert counter.count(texts) == expected
    monkeypatch.setattr(token_counts, "CHUNK", 1000)
    assert [counter.count_long(text) if len(text) < 10_000 else n for text, n in zip(texts, expected)] == expected


def test_segmentations_are_lossless_and_repeatable(odd_documents, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    first = pieces.segment_documents(odd_documents, model)
    again = {(r.doc_id, tuple(r.pieces)) for r in pieces.segment_documents(odd_documents.repartition(5), model).collect()}
    rows = first.collect()
    assert all(r.lossless for r in rows) and {(r.doc_id, tuple(r.pieces)) for r in rows} == again
    texts = first.select("doc_id", pieces.decoded_text(F.col("pieces"), model).alias("text")).where("doc_id = 7").collect()
    assert texts[0].text == "naïve café – 日本語 ▁ \x00 <|endoftext|>"


def test_segmentations_follow_their_weights(tokenizers):
    lattice = pieces.PieceLattice(f"{tokenizers}/piece_bpe_32k.model", 1.0)
    weight = {surface: w for width, keys, ids, ws in lattice.tables for surface, w in zip((lattice.surface[i] for i in ids.tolist()), np.exp(ws))}
    chances = {}

    def split(rest, parts, chance):
        if not rest:
            chances[parts] = chance
        for end in range(1, len(rest) + 1):
            if rest[:end] in weight:
                split(rest[end:], (*parts, rest[:end]), chance * weight[rest[:end]])

    split(b" then", (), 1.0)
    drawn = lattice.sample(["then"] * 20_000, np.arange(20_000))
    seen = {}
    for ids in drawn:
        parts = tuple(lattice.surface[i] for i in ids.tolist())
        seen[parts] = seen.get(parts, 0) + 1 / 20_000
    total = sum(chances.values())
    assert all(abs(seen.get(parts, 0) - chance / total) < 0.015 for parts, chance in chances.items())


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    prototypes = language.language_prototypes(docs.where("doc_id % 3 > 0"))
    held_out = language.identify_languages(docs.where("doc_id % 3 = 0"), prototypes)
    assert held_out.where("lang_pred = lang").count() > 0.97 * held_out.count()


def test_language_of_odd_rows(odd_documents):
    prototypes = language.language_prototypes(odd_documents)
    found = {r.doc_id: r for r in language.identify_languages(odd_documents, prototypes).collect()}
    assert all(found[i].lang_pred == "und" and found[i].lang_score == 0 for i in (3, 4, 5))
    nothing = language.language_prototypes(odd_documents.limit(0))
    assert language.identify_languages(odd_documents, nothing).where("lang_pred <> 'und'").count() == 0


def test_maximal_segments_match_brute_force():
    import numpy as np
    numbers = np.random.default_rng(3)
    for _ in range(200):
        scores = numbers.integers(-4, 5, 12).astype(float)

        def search(low, high):
            if low >= high:
                return []
            best = max(((scores[a:b].sum(), a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)))
            return [] if best[0] <= 0 else search(low, best[3]) + [best[0]] + search(best[4], high)

        assert [s for _, _, s in toxicity.maximal_segments(scores)] == search(0, 12)


def test_toxicity_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where("doc_id % 4 > 0"))
    scored = toxicity.score_documents(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), model)
    toxic = scored.where("toxic = 1")
    assert toxic.where("toxicity >= 0.3").count() > 0.85 * toxic.count()
    assert scored.where("toxic = 0 and toxicity >= 0.3").count() < 0.02 * scored.count()


def test_toxicity_of_odd_rows_without_labels(odd_documents):
    labels = odd_documents.limit(0).selectExpr("doc_id", "size as toxic")
    scored = toxicity.score_documents(odd_documents, toxicity.fit(odd_documents, labels))
    assert scored.where("toxicity between 0 and 1").count() == odd_documents.count()


def test_passages_shared_by_two_documents(spark):
    words = lambda start, n: " ".join(f"w{start + i}" for i in range(n))
    passage = " ".join(f"{words(10 * i, 9).capitalize()}." for i in range(7))
    changed = passage.replace("w33", "other")
    docs = spark.createDataFrame([
        (1, f"{words(500, 20)}. {passage} {words(600, 20)}."), (2, f"{words(700, 30)} {passage} {words(800, 5)}"),
        (3, f"Short.\n{changed}"), (4, words(900, 80) + "."), (5, None), (6, ""),
    ], "doc_id long, text string")
    found = {r.doc_id: r for r in passages.shared_passages(docs).collect()}
    assert set(found) == {1, 2, 3}
    assert len({r.component_id for r in found.values()}) == 1
    assert [found[i].removed for i in (1, 2, 3)] == [False, True, True]


def test_lines_of_one_edited_sentence_are_shared_passages(spark):
    line = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{line}."), (2, f"Short.\n{line.replace('w30', 'other')}."), (3, line.replace("w", "v"))],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.keep_doc_id, r.removed) for r in passages.shared_passages(docs).collect()}
    assert found == {(1, 1, False), (2, 1, True)}


def numbered(start: int, count: int) -> str:
    return " ".join(f"w{start + i}" for i in range(count))


def test_passages_are_found_whatever_the_lines_and_sentences(spark):
    words = numbered(0, 72).split()
    docs = spark.createDataFrame([
        (1, numbered(0, 72)), (2, "\n".join(" ".join(words[i:i + 12]) for i in range(0, 72, 12))),
        (3, f"{numbered(500, 14)} {numbered(1000, 60)} {numbered(600, 9)}."), (4, f"{numbered(700, 25)} {numbered(1000, 60)} {numbered(800, 3)}."),
        (5, numbered(2000, 33)), (6, numbered(2000, 33)), (7, f"{numbered(3000, 80)}\n{numbered(3000, 80)}"), (8, ""), (9, None), (None, words[0]),
    ], "doc_id long, text string").selectExpr("*", "1 as run", "2 as key", "3 as place")
    found = passages.shared_passages(docs.unionByName(docs)).collect()
    assert {(r.doc_id, r.keep_doc_id, r.removed) for r in found} == {(1, 1, False), (2, 1, True), (3, 3, False), (4, 3, True)}
    assert len(found) == 4 and all(34 <= r.words <= 72 for r in found)
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_every_similar_pair_of_a_crowded_bucket_is_joined(spark, monkeypatch):
    base, rows = numbered(0, 60).split(), []
    for i in range(80):
        # Different pairs share half of their shingles, and so many buckets; those of a pair are over 0.8 similar.
        one = [*base]
        one[7 + i % 20], one[30 + i % 13] = f"a{i}", f"b{i}"
        rows += [(2 * i, " ".join(one)), (2 * i + 1, " ".join([*one[:50 + i % 5], f"c{i}", *one[51 + i % 5:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    paragraphs = passages.sketches(docs, 17, 13, 34).where("bands is not null").localCheckpoint()
    for most in (1024, 16):
        monkeypatch.setattr(passages, "PART_PARAGRAPHS", most)
        found = {r.key: r.component_id for r in passages.similar_paragraphs(docs, paragraphs).collect()}
        groups = {}
        for row in paragraphs.collect():
            groups.setdefault(found.get(row.key, row.key), set()).add(row.doc_id)
        assert sorted(map(sorted, groups.values())) == [[2 * i, 2 * i + 1] for i in range(80)]


def test_parts_shared_with_different_documents_are_never_all_removed(spark):
    one, other = numbered(0, 60), numbered(100, 60)
    docs = spark.createDataFrame([(1, one), (2, f"{one} {other}"), (3, other)], "doc_id long, text string")
    found = {r.doc_id: r for r in passages.shared_passages(docs).collect()}
    assert [found[i].removed for i in (1, 2, 3)] == [False, False, True]
    assert len({r.component_id for r in found.values()}) == 1


def test_documents_sharing_51_words_are_reported(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    first, sharing = {}, set()
    for doc_id, text in docs.where("text is not null").select("doc_id", "text").collect():
        words = text.lower().split()
        for i in range(len(words) - 50):
            other = first.setdefault(" ".join(words[i:i + 51]), doc_id)
            if other != doc_id:
                sharing |= {other, doc_id}
    found = {r.doc_id for r in passages.shared_passages(docs).select("doc_id").collect()}
    assert len(sharing) > 100 and len(found & sharing) >= 0.98 * len(sharing)


def test_license_notices(spark):
    docs = spark.createDataFrame([
        (1, "Some text.\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "His driving license was taken away."), (4, None), (5, ""), (6, "Nothing of the kind.\n" * 3),
    ], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph_no, r.family) for r in licenses.license_notices(docs).collect()}
    assert found == {(1, 1, "MIT"), (2, 0, "Apache-2.0")}


def test_license_notices_over_several_lines_and_of_any_kind(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version %d of the License, or
# (at your option) any later version."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    around = "and then the words of the text went on with no end to it in the way of all that was said before " * 20
    docs = spark.createDataFrame(list(enumerate([
        gpl % 3, mpl, "// SPDX-License-Identifier: Apache-2.0\nint main", "Some text.\nAll rights reserved.",
        "Released under the Example Public License.", "SPDX-License-Identifier: GPL-2.0-only", gpl % 2,
        f"{around}\nReleased under the MIT License\n{around}", "The permission to enter\nwas not given.",
    ])), "doc_id long, text string")
    found = {(r.doc_id, r.paragraph_no, r.family) for r in licenses.license_notices(docs).collect()}
    assert found == {(0, 0, "GPL-3.0"), (1, 0, "MPL-2.0"), (2, 0, "Apache-2.0"), (3, 1, "proprietary"),
                     (4, 0, "unknown"), (5, 0, "GPL-2.0"), (6, 0, "GPL-2.0"), (7, 1, "MIT")}


def test_license_notices_need_no_word_for_licence(spark):
    docs = spark.createDataFrame([(1, "Released under the GPL v2."), (2, "A tool.\nThis file is distributed under CC BY-SA 4.0."), (3, "He studied at MIT."),
                                  (4, "Released under pressure of time.")], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph_no, r.family) for r in licenses.license_notices(docs).where("doc_id < 4").collect()}
    assert found == {(1, 0, "GPL-2.0"), (2, 1, "CC-BY-SA")}


def test_license_notices_are_told_apart(spark):
    expected = {
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND"],
        "Released under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "Released under the MIT License\nLicensed under CC BY 4.0": ["CC-BY", "MIT"],
        "Licensed under the MIT License or the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": ["CC-BY-NC-SA"],
        "// SPDX-License-Identifier: (MIT OR LGPL-2.1-or-later)": ["LGPL-2.1", "MIT"],
        "Released under the GNU General Public License.": ["unknown"],
        "Released under the ISC License.": ["unknown"],
        "Her license to practise medicine was taken away.": [],
    }
    source = "// Released under the MIT License\nint main() {\n" + "  count = count + 1;\n" * 30 + "}"
    docs = spark.createDataFrame(list(enumerate([*expected, source])), "doc_id long, text string").selectExpr("*", "1 as words", "2 as named", "3 as family")
    found = licenses.license_notices(docs).collect()
    assert [sorted(r.family for r in found if r.doc_id == i) for i in range(len(expected))] == list(expected.values())
    assert [(r.family, r.notice) for r in found if r.doc_id == len(expected)] == [("MIT", "// Released under the MIT License")]
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_profiles_of_many_scripts_take_little_memory():
    numbers = np.random.default_rng(3)
    texts = ["".join(map(chr, numbers.integers(0x4E00, 0x9FFF, 20_000))) for _ in range(128)]
    language.letter_symbols(), language.letter_vectors()
    tracemalloc.start()
    found = language.profiles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
    assert np.array_equal(found[:2], language.profiles(texts[:2]))
