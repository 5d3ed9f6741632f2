"""Finding licence notices with a trained sentence classifier."""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How each licence family is called.  Versions count up to trailing zeros, so 2.0 is 2.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License 1.1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "CC0": ["CC0", "Creative Commons Zero"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "CC-BY-NC-SA": ["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"],
    "CC-BY-NC-ND": ["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"],
}

# Ways to put a text under a licence.
GRANTS = [
    "Released under the {}.", "Licensed under {}.", "This work is licensed under the {}.", "This file is distributed under {} 4.0.",
    "This project is licensed under the terms of the {}.", "It may be used and redistributed under the {}, see the file LICENSE.",
    "This Source Code Form is subject to the terms of the {}.",
]

# Notices that do not name their licence, or not in one piece.
WORDED = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "proprietary": ["All rights reserved.", "This software is proprietary and confidential.",
                    "Unauthorized copying of this file, via any medium, is strictly prohibited."],
}
HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
          "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
HEADERS = {
    "GPL-2.0": ("GNU General Public License", "2"), "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"), "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
FAMILIES = [*NAMES, "proprietary"]

# Sentences that speak of licences but grant none.
OTHER_USES = [
    "You need a driving license to rent a car.", "The restaurant lost its license to sell wine last year.",
    "Her license to practise medicine was renewed in spring.", "No permission was given to enter the building.",
    "He studied at MIT before he joined the lab.", "The server at MIT runs BSD.", "GPL v3 was published in 2007.",
    "The permission to build was granted by the city.", "The bank may redistribute the profits among its members.",
    "You may obtain a copy of the License at the address below.", "See the License for the specific language governing permissions.",
]
UNKNOWN = "unknown"

# Words that do not tell one licence from another.
COMMON = ["license", "version", "the", "software"]

# Sentences with one of these words are no examples of ordinary text.
MENTION = r"(?i)licen[sc]|permission|redistribut|rights\s+reserved|proprietary|unauthori[sz]ed\s+copying"

# Wording that grants rights under some licence that is named.
GRANT = (r"(?i)\b(licen[sc]ed|released|distributed|published|available)\s+under\s+(?!the\s+licen[sc]e\b)|\bpermission\s+is\s+(hereby\s+)?granted\b"
         r"|\bunder\s+the\s+terms\s+of\b.*\blicen[sc]e|\bredistribution\b.*\bpermitted\b")
# A word that each name or wording has, so a sentence with none of them names no family.
KEY_WORDS = sorted({max((w for w in re.findall("[a-z0-9]+", text.lower()) if w not in COMMON), key=len)
                    for texts in [*NAMES.values(), *WORDED.values()] for text in texts})
NAMING = rf"(?i)(?<![a-z0-9])(?:{'|'.join(KEY_WORDS)})(?![a-z0-9])"
IDENTIFIER = r"(?i)SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)"

# The end of a line of the usual width that ends no sentence, with the comment mark of the next line.
WRAP = r"(?=[ \t\r]*\n)(?<=(?m:^)[^\n]{49,119}[^\n.!?\s])[ \t\r]*\n(?=[^\n\p{L}\p{N}]*[\p{L}\p{N}])[ \t]*(?:#+|\*+|/{2,}|-{2,}|;+)?[ \t]*"
SENTENCE_END = r"(?<=[.!?])\s+(?=[\p{Lu}\"'(])"

FEATURES = 1 << 12

# Sentences of the documents without a mention that the unknown class learns from.
ORDINARY = 500

# Models that check the classifier, and the share of notices in wordings it doesn't know that may be lost.
FOLDS, LOST = 3, 0.02


def words(text: Column) -> Column:
    """Lower-case words; versions are words without trailing zeros and without the letter v before them."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"\bv(?:\.\s*)?(?=\d)", ""), r"(\d)(?:\.0)+\b", "$1")
    return F.filter(F.split(F.replace(plain, F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")


def with_features(sentences: DataFrame) -> DataFrame:
    """Add ``words`` and a sparse vector of the words, word pairs and triples of ``sentence``."""
    def ngrams(width: int) -> Column:
        starts = F.when(F.size("words") >= width, F.sequence(F.lit(1), F.size("words") - width + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice("words", i, width), " "))

    terms = sentences.withColumn("words", words(F.col("sentence"))).withColumn("terms", F.concat("words", ngrams(2), ngrams(3)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(terms)


def examples(docs: DataFrame) -> DataFrame:
    """``family, wording, sentence``: notices of all families, and other sentences as ``unknown``."""
    rows = [(family, i, grant.format(name)) for family, names in NAMES.items() for name in names for i, grant in enumerate(GRANTS)]
    rows += [(family, i, text) for family, texts in WORDED.items() for i, text in enumerate([*texts, *texts])]
    rows += [(family, i, HEADER.format(*names)) for family, names in HEADERS.items() for i in range(1, 3)]
    rows += [(UNKNOWN, i, text) for i, text in enumerate(OTHER_USES)]
    # The smallest hashes are the same rows in every run.
    ordinary = (docs.select(F.substring_index("text", "\n", 1).alias("sentence")).where(F.col("sentence").isNotNull() & ~F.col("sentence").rlike(MENTION) & ~F.col("sentence").rlike(GRANT))
                .select(F.lit(UNKNOWN).alias("family"), F.pmod(F.xxhash64("sentence"), F.lit(len(GRANTS))).cast("int").alias("wording"), "sentence")
                .orderBy(F.xxhash64("sentence"), "sentence").limit(ORDINARY))
    return docs.sparkSession.createDataFrame(rows, "family string, wording int, sentence string").unionByName(ordinary).coalesce(1)


def family_probability(families: Column) -> Column:
    """The probability that the model gives to the ``families`` together."""
    place = F.create_map(*(F.lit(x) for i, family in enumerate(FAMILIES, 1) for x in (family, i)))
    return F.aggregate(families, F.lit(0.0), lambda total, family: total + vector_to_array("classes")[place[family]])


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """Fit the classifier, and the least probability at which its families count.

    ``FOLDS`` further models each leave out one wording of all families.  The
    bound is the one that all but ``LOST`` of the notices left out reach.
    """
    label = F.array_position(F.lit([UNKNOWN, *FAMILIES]), F.col("family")).cast("double") - 1
    known = with_features(examples(docs)).withColumn("label", label).persist()
    learner = LogisticRegression(family="multinomial", regParam=0.001, maxIter=30, probabilityCol="classes")
    reached = []
    for number in range(FOLDS):
        model = learner.fit(known.where(F.col("wording") != number))
        left_out = known.where((F.col("wording") == number) & (F.col("family") != UNKNOWN))
        reached += [row[0] for row in model.transform(left_out).select(family_probability(F.array("family"))).collect()]
    model = learner.fit(known)
    known.unpersist()
    return model, sorted(reached)[int(LOST * len(reached))]


def telling_words(spark: SparkSession) -> Column:
    """An array of ``family, words``: the words that a notice must have for each name and wording."""
    rows = [(family, text) for family, texts in [*NAMES.items(), *WORDED.items()] for text in texts]
    found = (spark.createDataFrame(rows, "family string, text string")
             .select("family", F.array_except(words(F.col("text")), F.lit(COMMON)).alias("words")).collect())
    return F.array(*(F.struct(F.lit(row["family"]).alias("family"), F.lit(row["words"]).alias("words")) for row in found))


def named_families(telling: Column, said: Column) -> Column:
    """The families with all telling words among ``said``, without those that another one's words include."""
    def has(large: Column, small: Column) -> Column:
        return F.size(F.array_except(small, large)) == 0

    named = F.filter(telling, lambda t: has(said, t["words"]))
    closest = F.filter(named, lambda t: ~F.exists(named, lambda other: has(other["words"], t["words"]) & ~has(t["words"], other["words"])))
    return F.array_distinct(closest["family"])


def identified_families(identifier: Column) -> Column:
    """The families of an SPDX expression, ``unknown`` for identifiers outside them."""
    plain = F.regexp_replace(F.regexp_replace(identifier, r"(?i)(-only|-or-later|\+)(?=\s|$)", ""), r"(?i)\b(cc-[a-z-]+|cc0|bsd)-[\w.]*(-clause)?", "$1")
    by_name = F.create_map(*(F.lit(x) for family in FAMILIES for x in (family.lower(), family)))
    return F.array_distinct(F.transform(F.split(F.lower(plain), r"\s+(?:and|or|with)\s+"), lambda i: F.coalesce(by_name[i], F.lit(UNKNOWN))))


def mentions(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph_no, sentence`` for the sentences that name a family, grant rights or hold an identifier.

    No other sentence can be a notice, whatever its probability.  Wrapped lines
    are joined first.
    """
    paragraphs = F.split(F.regexp_replace("text", WRAP, " "), "\n")
    sentences = F.flatten(F.transform(paragraphs, lambda p, i: F.transform(
        F.filter(F.split(p, SENTENCE_END), lambda s: s.rlike(NAMING) | s.rlike(GRANT) | s.rlike(IDENTIFIER)),
        lambda s: F.struct(i.alias("paragraph_no"), F.trim(s).alias("sentence")))))
    return docs.select("doc_id", F.inline(sentences))


def license_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph_no, family, probability, notice`` for every licence notice.

    A notice is one sentence.  Paragraphs end with a line and are counted from 0;
    lines that are wrapped at a usual width are joined first.  An SPDX identifier
    names the families itself.  Otherwise the
    sentence must have all telling words of a family's name, such as the version,
    with no other name that fits more closely, and the classifier must find the
    families so named likely enough; ``probability`` is theirs.  A sentence that
    names several licences gives a row for each.  Other grants have the family
    ``unknown``, and sentences that only mention a licence give no row.  Null and
    empty texts give none either, and repeated rows give repeated results.
    """
    model, bound = train(docs)
    identifier = F.regexp_extract("sentence", IDENTIFIER, 1)
    scored = (model.transform(with_features(mentions(docs)))
              .withColumn("named", named_families(telling_words(docs.sparkSession), F.col("words"))))
    families = (F.when(identifier != "", identified_families(identifier))
                .when((F.size("named") > 0) & (F.col("probability") >= bound), F.col("named"))
                .when(F.col("sentence").rlike(GRANT), F.array(F.lit(UNKNOWN))))
    return scored.withColumn("probability", family_probability(F.col("named"))).select("doc_id", "paragraph_no", F.explode(families).alias("family"), "probability", F.col("sentence").alias("notice"))
