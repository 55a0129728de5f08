"""Licence notices in documents, by a trained paragraph classifier.

Paragraphs that name the subject of a notice become sparse sets of words and
word pairs. Multinomial logistic regression, trained here on notices and on
other sentences, gives each licence family a probability. A cut-off learnt from
further sentences sends doubtful paragraphs to the unknown class. A comparison
with the family's texts, its qualifying terms and its version confirms the
rest. Only DataFrame and SQL functions (and Spark's own trainer) touch the rows.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of each licence family, without versions, which are read from the text.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "Expat license"],
    "Apache": ["Apache License", "Apache Software License", "Apache licence"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "BSD": ["BSD License", "BSD-style license", "3-Clause BSD license", "BSD 2-Clause License"],
    "MPL": ["Mozilla Public License", "MPL"],
    "ISC": ["ISC License", "ISC licence"],
    "BSL": ["Boost Software License"],
    "CC-BY": ["Creative Commons Attribution International License", "Creative Commons Attribution License", "CC BY"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike International License", "Creative Commons Attribution-ShareAlike License", "CC BY-SA"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial International License", "Creative Commons Attribution-NonCommercial License", "CC BY-NC"],
    "CC-BY-ND": ["Creative Commons Attribution-NoDerivatives International License", "Creative Commons Attribution-NoDerivs License", "CC BY-ND"],
    "CC-BY-NC-SA": ["Creative Commons Attribution-NonCommercial-ShareAlike International License", "CC BY-NC-SA"],
    "CC-BY-NC-ND": ["Creative Commons Attribution-NonCommercial-NoDerivatives International License", "CC BY-NC-ND"],
    "CC0": ["CC0", "CC0 Universal", "Creative Commons Zero"],
}
# Sentences that name a licence. The last two calibrate the cut-off.
FORMS = ["Licensed under the {}.", "Released under {}.", "This work is licensed under a {}.", "This project is distributed under the terms of the {}",
         "{}", "Use of this source code is governed by a {}.", "Content is available under {}.", "You can redistribute it and/or modify it under the terms of the {}",
         "Published under the {} or later, see the file LICENSE.", "This file is subject to the terms of the {}."]
# Sentences of the licences' own texts and standard notices.
NOTICES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"],
    "Apache": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "BSL": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.",
            "Dedicated to the public domain under CC0."],
}
UNKNOWN = "unknown"
ORDINARY = [
    "You need a driving license to rent a car.", "The restaurant lost its liquor license last year.",
    "All rights reserved.", "Copyright law protects the authors of books and songs.", "The license plate was found in the river.",
    "She was granted a fishing license by the county.", "The film was released in the spring of that year.",
    "He took the copyright notice as a joke and kept the copy.", "A doctor needs a license to practise in this state.",
    "The terms of the agreement were made public on Monday.", "Artistic license allows the poet to bend the facts.",
    "The public library is free for all residents.", "The software was sold under a commercial license.",
    "Licensed under the Eclipse Public License.", "Released under a proprietary license.", "This product is licensed, not sold.",
    "The warranty covers this device for two years.", "Use of this site is governed by the terms of service.",
    "The general public may visit the house with permission of the owner.", "The students at MIT wrote their own license.",
]
CALIBRATION = [
    "The pilot renewed the license before the flight.", "Copyright 2020 by the publisher, all rights reserved.",
    "The city issues a license for every street vendor.", "Contact us about a license for commercial use.",
]
# A notice names its subject by one of these words.
SUBJECT = (r"(?i)licen[sc]|copyright|redistribut|permission|warrant|public domain|creative commons|\bCC0|\bCC[ -]BY|\b[AL]?GPL|\bMPL\b")
# Paragraphs end at a blank line and at the end of a sentence; other line breaks run on.
PARAGRAPH_END = r"\n\s*\n|(?<=[.!?])\s+(?![a-z0-9])"
# Terms that tell related licences apart; a paragraph must hold those of its family and no other.
QUALIFIERS = {
    "SA": r" (sharealike|share alike|by (nc )?sa) ", "NC": r" (noncommercial|non commercial|by nc) ",
    "ND": r" (noderivatives|noderivs|no derivatives|no derivs|by (nc )?nd) ", "L": r" (lesser|library general|lgpl\w*) ", "A": r" (affero|agpl\w*) ",
}
QUALIFIED = {"GPL": "", "LGPL": "L", "AGPL": "A", "CC-BY": "", "CC-BY-SA": "SA", "CC-BY-NC": "NC", "CC-BY-ND": "ND", "CC-BY-NC-SA": "SANC", "CC-BY-NC-ND": "NCND"}
UNVERSIONED = ("MIT", "BSD", "ISC")
DENIED = r" (not|never|no longer|isn t|aren t|neither|nor) (\w+ ){0,3}(licensed|released|covered|available|governed|distributed|published) (\w+ )?(under|by) "
VERSION = r"(?i)(?:version|\bv\.?|gpl[ -]?v?|licen[sc]e[,-]?|mpl[ -]?)\s*(\d(?:\.\d)?)(?![\d.]*\d)"
DOTTED = r"(?<![\d.])(\d\.\d)(?![\d.]*\d)"


def _words(text: Column) -> Column:
    """Lower-case words; numbers are left to the comparison of versions."""
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w.rlike("[a-z]") & ~w.rlike("^v[0-9]+$"))


def _pairs(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))


def _terms(text: Column) -> Column:
    """Distinct words and neighbouring word pairs."""
    return F.array_distinct(F.concat(_words(text), _pairs(_words(text))))


def _template(text: Column) -> Column:
    """The word pairs of a text, or its only word."""
    return F.when(F.size(_words(text)) > 1, _pairs(_words(text))).otherwise(_words(text))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.explode(parsed).alias("x")).select("x.*")


def _examples(forms: list[str], notices: bool, others: list[str]) -> list[dict]:
    named = [(family, form.format(name)) for family, names in NAMES.items() for name in names for form in forms]
    quoted = [(family, text) for family, texts in NOTICES.items() for text in texts] if notices else []
    return [{"family": f, "text": t} for f, t in named + quoted + [(UNKNOWN, t) for t in others]]


def train(spark: SparkSession, regularisation: float = 0.0005) -> tuple[DataFrame, float]:
    """Term weights (``term``, ``weights`` by class) and the cut-off of the unknown class.

    The cut-off lies half-way between the most licence-like ordinary sentence
    and the least certain notice, among sentences that training did not see.
    """
    classes = [UNKNOWN, *NAMES]
    number = F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1
    rows = _table(spark, _examples(FORMS[:-2], True, ORDINARY), "family:string,text:string")
    rows = rows.select(number.cast("double").alias("label"), _terms(F.col("text")).alias("terms"))
    counted = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(rows)
    model = LogisticRegression(regParam=regularisation, family="multinomial", standardization=False, maxIter=60).fit(counted.transform(rows))
    matrix, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    table = [{"term": term, "weights": matrix[:, k].tolist()} for k, term in enumerate(counted.vocabulary)]
    weights = _table(spark, [*table, {"term": "", "weights": bias.tolist()}], "term:string,weights:array<double>")
    unseen = _table(spark, _examples(FORMS[-2:], False, CALIBRATION), "family:string,text:string")
    checked = classify(unseen.withColumn("key", F.xxhash64("text")), weights, ["key", "family"]).collect()
    notices = [r["probability"] for r in checked if r["family"] == r["licence"]]
    ordinary = [r["probability"] for r in checked if r["family"] == UNKNOWN]
    return weights, max(max(ordinary), (min(notices) + max(ordinary)) / 2)


def classify(paragraphs: DataFrame, weights: DataFrame, key: list[str]) -> DataFrame:
    """The likeliest family of each paragraph and its probability, by ``key``."""
    classes, names = len(NAMES) + 1, list(NAMES)
    terms = paragraphs.select(*key, F.explode(F.concat(_terms(F.col("text")), F.array(F.lit("")))).alias("term"))
    sums = terms.join(weights, "term").groupBy(*key).agg(*[F.sum(F.col("weights")[k]).alias(f"_{k}") for k in range(classes)])
    top = F.greatest(*[F.col(f"_{k}") for k in range(classes)])
    total = sum((F.exp(F.col(f"_{k}") - top) for k in range(1, classes)), F.exp(F.col("_0") - top))
    best = F.greatest(*[F.struct((F.exp(F.col(f"_{k + 1}") - top) / total).alias("probability"), F.lit(n).alias("licence"))
                        for k, n in enumerate(names)])
    return sums.select(*key, best.alias("best")).select(*key, "best.*")


def _confirmed(text: Column, family: Column, alike: Column, least_alike: float) -> Column:
    """Whether a paragraph agrees with its family's texts and terms, and doesn't deny the licence."""
    plain = F.concat(F.lit(" "), F.array_join(_words(text), " "), F.lit(" "))
    found = F.concat(*[F.when(plain.rlike(pattern), name).otherwise("") for name, pattern in QUALIFIERS.items()])
    wanted = F.create_map(*[F.lit(x) for pair in QUALIFIED.items() for x in pair])[family]
    return (alike >= least_alike) & F.coalesce(found == wanted, F.lit(True)) & ~plain.rlike(DENIED)


def _versioned(text: Column, family: Column) -> Column:
    """The family with the version that the paragraph names, if any."""
    version = F.coalesce(*[F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")) for pattern in (VERSION, DOTTED)])
    version = F.when(version.contains("."), version).otherwise(F.concat(version, F.lit(".0")))
    return F.when(family.isin(*UNVERSIONED) | version.isNull(), family).otherwise(F.concat(family, F.lit("-"), version))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_alike: float = 0.6) -> DataFrame:
    """Licence notices of every document, one row per paragraph that names a notice's subject.

    Paragraphs end at a blank line and at the end of a sentence; a line break
    inside a sentence runs on. Returns ``id``, ``text_key`` (xxhash64 of the
    text), ``paragraph`` (from 0), ``licence``, ``probability`` and ``alike``,
    the largest share of the word pairs of a name or notice that the paragraph
    holds. ``licence`` is the family with its version if one is named, such as
    ``GPL-2.0``. It is ``unknown`` below the learnt cut-off, if no text of the
    family is alike enough, if terms such as "NoDerivatives" don't fit the
    family, or if the sentence denies the licence. Null and empty texts give no
    row; rows equal in id and text give theirs once.
    """
    weights, cut_off = train(docs.sparkSession)
    text = F.col(text_col).cast("string")
    lines = (docs.where(text.rlike(SUBJECT))
             .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.posexplode(F.split(text, PARAGRAPH_END)).alias("paragraph", "text"))
             .where(F.col("text").rlike(SUBJECT)))
    key = ["id", "text_key", "paragraph"]
    # A notice recurs in many documents: each distinct paragraph is judged once.
    judged = classify(lines.select("text").distinct().withColumn("whole", F.col("text")), weights, ["whole"])
    whole, family = F.col("whole"), F.col("licence")
    texts = [{"licence": name, "text": text} for name, names in NAMES.items() for text in names + NOTICES.get(name, [])]
    templates = _table(docs.sparkSession, texts, "licence:string,text:string").groupBy("licence").agg(
        F.collect_list(_template(F.col("text"))).alias("templates"))
    judged = judged.join(F.broadcast(templates), "licence").withColumn("alike", F.array_max(F.transform(
        "templates", lambda t: F.size(F.array_intersect(t, _terms(whole))) / F.size(t))))
    sure = (F.col("probability") >= cut_off) & _confirmed(whole, family, F.col("alike"), least_alike)
    judged = judged.withColumn("licence", F.when(sure, _versioned(whole, family)).otherwise(UNKNOWN))
    return lines.distinct().join(judged, F.col("text") == whole).select(*key, "licence", "probability", "alike")
