"""Quality, language, licences and source mixing: held-out accuracy, hand-worked cases and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from retail_spark.llm import language, licences, mixing, quality
from tests.conftest import data_root

DOCS = "doc_id long, text string, lang string, source string"
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, "12 !? 34", "de", None), (None, "some words here", "en", "a"),
       (4, "word " * 30_000, "en", "a"), (5, "some words here", "en", "a"), (5, "some words here", "en", "a")]


def test_quality_of_held_out_documents(spark):
    data_dir = f"{data_root()}/sf0.01"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = quality.document_quality(spark, data_dir).join(labels, "doc_id").filter("held_out")
    right, good, score = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")),
                                   F.avg(F.when(F.col("quality") == 1, F.col("predicted"))), F.max("score")).first()
    assert right >= 0.97 and good >= 0.97 and score <= 1


def test_quality_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame(ODD, DOCS).withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(4, 0), (5, 1), (2, 0), (9, 1), (1, None)], "doc_id long, quality int")
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() <= len(ODD)
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == len(ODD)
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0


def test_language_of_held_out_documents(spark):
    data_dir = f"{data_root()}/sf0.01"
    found = language.document_language(spark, data_dir)
    truth = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang").dropna()
    assert found.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    right = found.join(truth, "doc_id").filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] >= 0.97


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS).withColumn("lang_pred", F.lit("own"))
    model = language.fit_language_model(docs)
    found = language.predict_language(docs.select("doc_id", "text"), model).collect()
    assert [(r["lang_pred"], r["score"]) for r in found if r["doc_id"] in (1, 2, 3)] == [("und", 0.0)] * 3
    kept = language.keep_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == 4
    assert language.keep_known_language(docs.limit(0)).count() == 0


def test_languages_of_a_batch_are_those_of_each_text_alone(monkeypatch):
    chances = np.random.default_rng(3).dirichlet(np.ones(language.BUCKETS), 3)
    model = language.LanguageModel(["de", "en", "fr"], np.log(chances).T.astype(np.float32), np.log([0.2, 0.3, 0.5]),
                                   np.array([1.0, 2.0, 3.0]))
    texts = ["a", None, "word " * 500, "", "12", "Übung", "one more text", "x" * 997, "b"]
    monkeypatch.setattr(language, "BATCH_GRAMS", 64)
    names, scores, fits = model.predict(texts)
    for i, text in enumerate(texts):
        if not text or text == "12":
            assert (names[i], scores[i], fits[i]) == ("und", 0, 0)
            continue
        grams = language.gram_buckets(text)
        likely = np.array([sum(float(model.weights[g, k]) for g in grams) for k in range(3)]) + model.priors
        best = int(likely.argmax())
        assert names[i] == model.languages[best]
        assert abs(scores[i] - 1 / np.exp(likely - likely[best]).sum()) < 1e-6
        assert abs(fits[i] - (likely[best] - model.priors[best]) / len(grams)
                   - 3 * model.spreads[best] * np.sqrt(3 / len(grams))) < 1e-6


def test_texts_in_no_learned_language_are_dropped(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    good = docs.join(spark.read.parquet(f"{data_root()}/sf0.01/labels.parquet").filter("quality = 1"), "doc_id", "left_semi")
    letters = random.Random(7)
    other = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
             "Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", "人人生而自由,在尊严和权利上一律平等。",
             "".join(letters.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(80))]  # made up for the test
    added = spark.createDataFrame([(-1 - i, f"{t} " * 5, None) for i, t in enumerate(other)], docs.schema)
    kept = language.keep_known_language(docs.unionByName(added))
    assert kept.filter("doc_id < 0").count() == 0
    assert good.join(kept, "doc_id", "left_anti").count() <= 0.005 * good.count()


def test_licence_notices(spark):
    text = ("Some words first.\nReleased under the MIT License.\n\nLICENSED!! UNDER!! CC!! BY-NC!! 4.0.\n"
            "This work is licensed under the GNU General Public License, version 2. The licence of a shop for cut flowers and for garden tools.")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a licence is a permission " * 5000)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: [n["licence"] for n in r["notices"]] for r in licences.scan_licences(docs).collect()}
    assert found == {1: ["MIT", "CC-BY-NC-4.0", "GPL-2.0"], 2: [], 3: [], 4: []}


def test_licence_notices_wrapped_over_lines():
    index = licences.TemplateIndex(licences.TEMPLATES, 0.8)
    prose = "The tool sorts large tables by several keys and writes them in parts. It needs no settings. Released under\n" \
            "the MIT License. More about its options and about what each of them does is in the guide\nto the tool."
    assert licences.find_notices(prose, index) == [licences.Match("MIT", 1.0, 17, 5)]
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n{0}of this software and "
           "associated documentation files (the \"Software\"), to deal\n{0}in the Software without restriction, including "
           "without limitation the rights\n{0}to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n{0}"
           "copies of the Software, and to permit persons to whom the Software is\n{0}furnished to do so, subject to the "
           "following conditions:\n{1}\n{0}The above copyright notice shall be included in all copies.\n")
    code = "".join(f"row{i} = key{i}\n" for i in range(50))
    for sign in (" * ", "# ", "// "):
        source = f"{sign}Sorts tables by several keys\n{sign.rstrip()}\n{sign}{mit.format(sign, sign.rstrip())}{code}"
        assert [(m.licence, m.similarity) for m in licences.find_notices(source, index)] == [("MIT", 1.0)]


def test_licences_and_their_versions_are_told_apart():
    texts = dict(licences.full_texts())
    index = licences.TemplateIndex(licences.TEMPLATES + licences.full_texts(), 0.8)
    names = lambda text: {m.licence for m in licences.find_notices(text, index)}
    header = ("This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General "
              "Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or (at your "
              "option) any later version.")
    for name, *parts in [("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"),
                         ("LGPL-2.1", "library", "Lesser ", "2.1"), ("LGPL-3.0", "library", "Lesser ", "3"),
                         ("AGPL-3.0", "program", "Affero ", "3")]:
        assert names(header.format(*parts)) == {name}
        assert names(f"This work is licensed under the GNU {parts[1]}General Public License, version {parts[2]}.") == {name}
    assert names(header.format("program", "", "9")) == set()
    assert names("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
                 "was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.") == {"MPL-2.0"}
    other = "".join(f"row{i} = key{i}\n" for i in range(300))
    for name, text in texts.items():
        assert names(text) == names(f"Sorts tables by key.\n\n{text}\n\n{other}") == {name}
    conditions = texts["BSD-3-Clause"].split("THIS SOFTWARE")[0]
    assert names(conditions + other) == {"BSD-3-Clause"}


def test_each_notice_is_found_once_and_in_its_short_forms():
    index = licences.TemplateIndex(licences.TEMPLATES + licences.full_texts(), 0.8)
    names = lambda text: [m.licence for m in licences.find_notices(text, index)]
    for text, licence in [
            ("Released under the MIT License. Thanks.", "MIT"), ("License: MIT", "MIT"), ("Distributed under MIT.", "MIT"),
            ("Released under the GNU General Public License, version 3.", "GPL-3.0"), ("Licensed under the GPLv2.", "GPL-2.0"),
            ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
            ("This software is licensed under the 3-Clause BSD License.", "BSD-3-Clause"),
            ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", "CC-BY-NC-SA-4.0"), *[(t, n) for n, t in licences.full_texts()]]:
        assert names(text) == [licence], text[:80]
    assert names("Released under the MIT License.\nIt sorts.\n\nLicense: MIT\n") == ["MIT", "MIT"]
    for text in ("Released under the new schedule.", "License: see below", "Licensed under the Acme License, version 3.",
                 "The museum is open under the new licence of the town."):
        assert names(text) == []


def test_size_bounds_lose_no_template():
    index = licences.TemplateIndex(licences.TEMPLATES, 0.8)
    other = [(t, set(zip(w, w[1:]))) for t, w in
             ((t, re.findall(r"[^\W_]+", x.lower())) for t, x in licences.TEMPLATES)]
    for name, text in licences.TEMPLATES:
        words = re.findall(r"[^\W_]+", text.lower())
        for cut in range(len(words) // 4):
            piece = words[cut:]
            pairs = set(zip(piece, piece[1:]))
            best = max(2 * len(pairs & o) / (len(pairs) + len(o)) for _, o in other)
            found = index.best(piece)
            assert (found[1] if found else None) == (best if best >= 0.8 else None)


def test_water_filling_reshares_what_is_above_the_cap(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 190, 1.0)],
                                    "source string, source_size long, weight double")
    # a is clamped to 30; the other 270 words are shared 2 to 1.
    found = {r["source"]: round(r["target"], 6) for r in mixing.water_fill(sources).collect()}
    assert found == {"a": 30.0, "b": 180.0, "c": 90.0}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    first, again = (mixing.mixed_sizes(d) for d in (docs, docs.repartition(5)))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.filter("taken > 3 * size").count() == 0
    sums = first.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.05 * r["target"] for r in sums)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == sum(r["taken"] for r in sums)


def test_mix_takes_only_what_fits_whole_before_the_filler(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICES", 1)
    rows = [(i, "ab"[i % 2], 1000 if i % 5 == 0 else 10) for i in range(60)]
    sized = spark.createDataFrame(rows, "id long, source string, size long")
    for seed in (1, 2, 3):
        plan = mixing.mixing_plan(sized, seed=seed)
        inside = (sized.join(plan, "source").filter(mixing.uniform(seed, "mix", "id") <= F.col("last_draw"))
                  .groupBy("source").agg(F.sum("size").alias("words"),
                                         F.first(F.col("target") - F.col("repeats") * F.col("source_size")).alias("rest")))
        assert inside.count() > 0 and inside.filter("words > rest").count() == 0


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS).withColumn("copies", F.lit(7))
    assert mixing.mixed_sizes(docs).count() == len(ODD)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0
