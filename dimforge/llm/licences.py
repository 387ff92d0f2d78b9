"""Finds licence notices in documents and names their licence family.

Lines are paragraphs, and a line that was wrapped continues in the next. A sparse logistic regression on their words and word pairs, learned from
the notices below and from ordinary paragraphs, gives every paragraph a family or ``unknown``. The
least confidence is set from notices kept apart. A prediction is confirmed if the paragraph
shares enough words with a notice of its family.

Only column functions and Spark's own learners are used, which stay in the JVM.

Defined cases: NULL and empty texts have no paragraphs; equal notices in one text give one row
each; extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.runtime import materialize

UNKNOWN = "unknown"
SLOTS = 1 << 12
# Texts of which one ordinary paragraph each teaches the model what to leave alone.
MOST_ORDINARY = 1000
# A line break ends a paragraph unless this many characters before it lie within one sentence.
WRAPPED = 40

# Usual notices of each family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "This software is licensed under the MIT license.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the 3-Clause BSD License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GPL version 2 or later.",
        "Distributed under GPLv3 or later.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library under the terms of the GNU Lesser General Public License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under Creative Commons Zero.",
    ],
    "proprietary": [
        "Copyright the authors. All rights reserved.",
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the copyright holder. All rights reserved.",
    ],
    UNKNOWN: [
        "The driver must show a valid driving licence.",
        "See the license for details.",
        "The restaurant lost its licence to sell alcohol last year.",
        "The warranty covers two years.",
        "Questions of copyright were discussed at length by the committee.",
    ],
}


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits: the notices are English, so other letters only separate words."""
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def paragraphs(text: Column) -> Column:
    return F.split(text, f"\\n(?<![^\\n.!?:]{{{WRAPPED}}}\\n)")


def agreement(found: Column, known: Column) -> Column:
    """The largest share of the words of a known notice that a paragraph holds."""
    return F.array_max(F.transform(known, lambda k: F.size(F.array_intersect(found, k)) / F.size(F.array_distinct(k))))


@dataclass
class LicenceModel:
    pipeline: PipelineModel
    families: list[str]
    least: float


def _notices(spark: SparkSession) -> DataFrame:
    """Every notice as it is, without its first or last words, and after some other words."""
    families = list(NOTICES)
    rows = [(float(k), family, notice) for k, family in enumerate(families) for notice in NOTICES[family]]
    whole = spark.createDataFrame(rows, "label double, family string, notice string").withColumn("words", words(F.col("notice")))
    n = F.size("words")
    forms = F.array(
        F.col("words"),
        F.slice("words", F.lit(1), F.greatest(n - 1, F.lit(3))),
        F.slice("words", F.lit(2), n),
        F.concat(F.array(F.lit("note"), F.lit("that"), F.lit("this"), F.lit("text"), F.lit("is")), F.col("words")),
        F.concat(F.col("words"), F.array(F.lit("see"), F.lit("the"), F.lit("file"), F.lit("for"), F.lit("more"))),
    )
    return whole.select("label", "family", F.posexplode(forms).alias("form", "words"))


def _ordinary(docs: DataFrame) -> DataFrame:
    """One paragraph each of a bounded number of texts, the same on every run; notices among them are left out."""
    known = F.lit([r.words for r in _notices(docs.sparkSession).where("form = 0").where(F.col("family") != UNKNOWN).collect()])
    order = F.xxhash64("doc_id")
    chosen = docs.where("length(text) > 0").select("doc_id").orderBy(order, "doc_id").limit(MOST_ORDINARY)
    split = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(order.alias("order"), paragraphs(F.col("text")).alias("all"))
    one = materialize(split.select(words(F.get("all", F.pmod("order", F.size("all")).cast("int"))).alias("words")))
    return one.where((F.size("words") > 0) & (agreement(F.col("words"), known) < 0.7))


def learn_licences(docs: DataFrame) -> LicenceModel:
    """Learn the families from their notices, and what is none from ordinary paragraphs of ``docs``."""
    families = list(NOTICES)
    notices = _notices(docs.sparkSession)
    ordinary = _ordinary(docs).select(F.lit(float(families.index(UNKNOWN))).alias("label"), F.lit(UNKNOWN).alias("family"), F.lit(0).alias("form"), "words")
    # Notices with words after them are kept apart to set the least confidence.
    learned, apart = notices.where("form < 4").union(ordinary), notices.where("form = 4").where(F.col("family") != UNKNOWN)
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
        HashingTF(numFeatures=SLOTS, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=60, family="multinomial"),
    ]
    pipeline = Pipeline(stages=stages).fit(learned)
    sure = pipeline.transform(apart).select(F.array_max(vector_to_array("probability")).alias("p")).agg(F.percentile("p", F.lit(0.05))).first()[0]
    return LicenceModel(pipeline, families, min(float(sure), 0.5))


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``(doc_id, line, licence, confidence, agreement, confirmed, notice)`` for every paragraph that is likelier of some family than none.

    ``line`` counts paragraphs from 0. The licence is ``unknown`` if no family is likely enough. ``agreement`` is the largest
    share of the words of a known notice that the paragraph holds.
    """
    # Words are found before the rows are made, so that no later step finds them again.
    found = F.transform(paragraphs(F.col("text")), lambda p: F.struct(p.alias("notice"), words(p).alias("words")))
    lines = docs.select("doc_id", F.posexplode(found).alias("line", "p")).select("doc_id", "line", "p.notice", "p.words").where(F.size("words") > 0)
    scored = model.pipeline.transform(lines).where(F.col("prediction") != model.families.index(UNKNOWN))
    names = F.array(*[F.lit(f) for f in model.families])
    scored = scored.select("doc_id", "line", "notice", "words", F.get(names, F.col("prediction").cast("int")).alias("licence"), F.array_max(vector_to_array("probability")).alias("confidence"))
    known = _notices(docs.sparkSession).where("form = 0").groupBy(F.col("family").alias("licence")).agg(F.collect_list("words").alias("known"))
    named = scored.join(F.broadcast(known), "licence").withColumn("agreement", agreement(F.col("words"), F.col("known")))  # one row per family
    sure = F.col("confidence") >= model.least
    return named.select(
        "doc_id", "line", F.when(sure, F.col("licence")).otherwise(UNKNOWN).alias("licence"), "confidence", "agreement", (sure & (F.col("agreement") >= 0.7)).alias("confirmed"), "notice"
    )
