"""Toxicity, language, personal data, licences and vector search on made-up rows."""

import itertools
import re
import time
import tracemalloc

import numpy as np

from campuscard.llm import jobs, language, licenses, neighbours, personal_data, toxicity
from tests.llm.made_up import SCHEMA, documents, prose

# Made-up insults and spellings, for the test only.
INSULTS = ["numbskull", "blockhead", "dimwit"]
HIDDEN = ["numb5kull", "bl0ckhead", "d1mwit", "dimmmwit", "d i m w i t", "b.l.o.c.k.h.e.a.d"]


def test_restored_spellings_score_as_toxic(spark):
    rows = [(prose(i), 0) for i in range(150)] + [(f"{prose(i, 30)} {INSULTS[i % 3]} {prose(i + 900, 30)}", 1)
                                                  for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    model = toxicity.train(labelled.select("text"), labelled)
    docs = [(i, f"{prose(i + 300, 20)} {word} {prose(i + 400, 20)}") for i, word in enumerate(HIDDEN)]
    docs += [(100 + i, prose(i + 500)) for i in range(20)] + [(200, None), (201, ""), (202, "!" * 5000)]
    found = {r["doc_id"]: r["score"] for r in toxicity.score_texts(
        spark.createDataFrame(docs, "doc_id long, text string"), model).collect()}
    assert all(found[i] >= 0.5 for i in range(len(HIDDEN)))
    assert all(score < 0.5 for i, score in found.items() if i >= 100)
    df = spark.createDataFrame(documents(), SCHEMA)
    assert toxicity.drop_toxic(df, model).columns == df.columns


def test_every_disguise_gives_the_word_behind_it(spark):
    # Made-up disguises of mild insults, for the test only.
    disguises = {"@$$": "ass", "a$$": "ass", "shi+": "shit", "idioot": "idiot", "duumb": "dumb", "an a s s": "ass",
                 "1d10t!": "idiot", "dumb!!": "dumb"}
    texts = spark.createDataFrame([(f"{prose(i)} ass shit idiot dumb",) for i in range(50)], "text string")
    restorer = toxicity.Restorer(toxicity.letter_model(texts))
    assert {text: word for text, word in disguises.items() if word not in restorer.words(f"what {text}")} == {}
    assert restorer.words("455 $4.50 2014-05-05 (455)") == set()


def test_empty_table_and_repeated_rows_are_scored(spark):
    model = toxicity.ToxicityModel(np.zeros((28, 28, 28)), {"idiot": 0}, np.array([-1.0, 0.1, 5.0]))
    docs = spark.createDataFrame([(1, "an idiot"), (1, "an idiot"), (2, "")], "doc_id long, text string")
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
    scores = [r["score"] for r in toxicity.score_texts(docs, model).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] > 0.5 > scores[2]


def test_training_without_labels_scores_below_one_half(spark):
    none = spark.createDataFrame([], "text string, label int")
    model = toxicity.train(none.select("text"), none)
    assert model.score({"any", "word"}) < 0.5


def test_languages_of_unseen_texts(spark):
    samples = {"en": "the house and the garden with a window that they were painting",
               "de": "das haus und der garten mit einem fenster die nicht gestrichen wurden",
               "fr": "la maison et le jardin avec une fenêtre que nous avons peinte hier"}
    model = language.train(spark.createDataFrame([(t, k) for k, t in samples.items()], "text string, lang string"))
    docs = [(1, "THE GARDEN"), (2, "der garten und das fenster"), (3, "une fenêtre"), (4, None), (5, "12 !?"), (6, "漢字")]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_languages(
        spark.createDataFrame(docs, "doc_id long, text string"), model).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["en", "de", "fr", "und", "und"]
    assert found[6][0] in samples and all(0 <= score <= 1 for _, score in found.values())


def test_pattern_spans_match_plain_regular_expressions():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    texts = ["a@b.c@d.e x@y @z.w q@@r.s", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.4", "v1.2.3 and a.b@c-d.e.f.", "é@b.c +é"]
    for text in texts:  # made-up addresses
        expected = [(m.start(), kind, m.end()) for kind, pattern in enumerate(patterns) for m in re.finditer(pattern, text)
                    if kind == 0 or max(map(int, m[0].split("."))) <= 255]
        assert personal_data.pattern_spans(text) == sorted(expected)


def test_field_adds_spellings_the_patterns_miss(spark):
    docs = [(1, "please phone (555) 013-9988 today"), (2, "in 2015 there were 300 of 20000"), (3, None),
            (4, "card 4111-1111-1111-1111, or +1 (499) 555-6503")]  # made-up numbers
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1]["spans"] == "phone:13:27" and found[1]["n_phone"] == 0
    assert found[2]["spans"] == found[3]["spans"] == ""
    assert found[4]["spans"] == "card:5:24,phone:29:46"


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Some words\nReleased under the MIT License."), ("a/b/x.txt", "no notice here"),
             ("a/b/c/COPYING", "Licensed under CC BY-NC 4.0."), ("a/b/c/y.txt", None), ("a/b/c/z.txt", "All rights reserved."),
             ("d/w.txt", "the licensed driver released the horse"), ("a/b/x.txt", "no notice here"), (None, "text")]
    found = {r["path"]: (r["license"], r["found_in"]) for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.txt": ("MIT", "a/LICENSE"),
        "a/b/c/COPYING": ("CC-BY-NC-4.0", "a/b/c/COPYING"), "a/b/c/y.txt": ("CC-BY-NC-4.0", "a/b/c/COPYING"),
        "a/b/c/z.txt": ("All-rights-reserved", "a/b/c/z.txt"), "d/w.txt": (None, None)}


# Notices as real files carry them, wrapped and commented; names and programs are made up for the test.
NOTICES = {
    "spdx.py": ("MIT", "# SPDX-License-Identifier: MIT\nimport os"),
    "spdx.c": ("Apache-2.0", "/* SPDX-License-Identifier: apache-2.0 */"),
    "either.rs": ("GPL-2.0 OR MIT", "// SPDX-License-Identifier: GPL-2.0-or-later OR MIT"),
    "gpl3.py": ("GPL-3.0", """#!/usr/bin/env python
# Frobnicate: turns frobs over.
# Copyright (C) 2014  Jane Doe
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import os"""),
    "gpl2.c": ("GPL-2.0", """/* This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */
int main() { return 0; }"""),
    "apache.go": ("Apache-2.0", """// Copyright 2014 Jane Doe
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
package frob"""),
    "owner.txt": ("All-rights-reserved", "Copyright (c) 2014, Jane Doe. All rights reserved."),
    "title2.txt": ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991"),
    "title3.txt": ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007"),
    "bsd/LICENSE": ("BSD-3-Clause", """Copyright (c) 2014, Jane Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    "bsd/x.txt": ("BSD-3-Clause", "no notice here"),
    "german.txt": (None, "Kommst du mit? Mit. Ohne."),
    "none.txt": (None, "the general public may use free software under the terms of this source, the licensed driver said"),
}


def test_wrapped_notices_spdx_lines_and_full_texts_name_their_licence(spark):
    full = {f"{name}/COPYING": (name, "Frobnicate is covered by these terms.\n\n" + " ".join(text.split()))
            for name, text in licenses.full_texts().items()}
    affero = licenses.full_texts()["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace(
        "GNU General", "GNU Affero General").replace("29 June 2007", "19 November 2007")
    wanted = NOTICES | full | {"web/LICENSE-AGPL": ("AGPL-3.0", affero), "web/x.txt": ("AGPL-3.0", "no notice here"),
                               "two/LICENSE-MIT": ("MIT", "MIT License"), "two/x.txt": ("MIT", "license to fish")}
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(
        [(path, text) for path, (_, text) in wanted.items()], "path string, text string")).collect()}
    assert found == {path: name for path, (name, _) in wanted.items()}


def test_vector_search_finds_nine_in_ten_and_breaks_ties_by_id(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(900, 16))
    x[10:40] = x[0]  # one vector many times over
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), enough=60, block=300).toPandas()
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(10, 20))
    hits = 0
    for query in range(0, 900, 50):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(900), distance)) if i != query][:10]
        hits += len(set(order) & set(found[found["query_id"] == query]["vec_id"]))
    assert hits >= 0.9 * 180


def test_empty_tables_and_long_texts_have_defined_results(spark):
    files = spark.createDataFrame([], "path string, text string")
    assert licenses.scan_licenses(files).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_vectors(vectors, vectors).count() == 0
    texts = spark.createDataFrame([(1, "1.2.3.4 " + "x9" * 200_000 + " a@b.org")] * 2 + [(2, None)], "doc_id long, text string")
    assert personal_data.find_personal_data(texts.limit(0)).count() == 0
    found = personal_data.find_personal_data(texts).collect()
    assert sorted((r["doc_id"], r["n_email"], r["n_ip"]) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 0, 0)]
    long = "\n".join([prose(7, 200_000), "Released under the MIT License.", prose(8, 50_000)])
    named = licenses.scan_licenses(spark.createDataFrame([("a.txt", long)], "path string, text string")).collect()
    assert [r["license"] for r in named] == ["MIT"]


def test_words_are_labelled_alike_alone_and_beside_longer_sequences():
    field = personal_data.trained_field()
    sequences = [words for words, _ in personal_data.labelled_sentences()] + [["12"] * 300]
    together, apart = field.decode(sequences), field.decode(sequences, most=1)
    alone = [field.decode([words])[0] for words in sequences]
    assert all((a == b).all() and (b == c).all() for a, b, c in zip(together, apart, alone))


def test_very_long_words_are_read_in_bounded_memory(spark):
    texts = spark.createDataFrame([(f"{prose(i)} idiot",) for i in range(50)], "text string")
    scorer = toxicity.Scorer(toxicity.ToxicityModel(toxicity.letter_model(texts), {"idiot": 0}, np.array([-9.0, 0, 30])))
    rnd = np.random.default_rng(8)
    genes = "".join(rnd.choice(list("acgt"), 1_000_000))  # made up
    encoded = "".join(rnd.choice(list("abcdefgh0123456789+/"), 100_000))
    began = time.monotonic()
    assert scorer.score(f"{genes} and {encoded}") < 0.5 < scorer.score(f"{genes} 1d10t")
    assert time.monotonic() - began < 30
    tracemalloc.start()
    scorer.score(genes)
    scorer.score(encoded[:20_000])
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_stretched_words_match_terms_but_terms_with_a_double_letter_need_one():
    model = toxicity.ToxicityModel(np.zeros((28, 28, 28)), {"fool": 0, "idiot": 1, "block-": 2})
    assert model.features({"fool"}) == model.features({"foooll"}) == [0]
    assert model.features({"fol", "blok", "block", "idio"}) == []
    assert model.features({"idioot", "bloockhead"}) == [1, 2]


def best_reading(model, written):
    """The likeliest letters by trying every combination."""
    choices = [toxicity._options(run[1], min(3, len(run[0])), False) for run in toxicity.RUNS.finditer(written)]
    found = []
    for combination in itertools.product(*choices):
        codes = [0, 0, *(code for _, letters, _ in combination for code in letters), 0]
        score = sum(cost for *_, cost in combination) + sum(model[a, b, c] for a, b, c in zip(codes, codes[1:], codes[2:]))
        found.append((score, "".join(text for text, *_ in combination)))
    return max(found)[1]


def test_readings_are_the_likeliest_of_all_combinations():
    model = np.log(np.random.default_rng(6).dirichlet(np.ones(28), size=(28, 28)))
    restorer = toxicity.Restorer(model)
    for written in ["1d10t", "d1!m6|t", "a$$", "iidd00", "h3ll0.w", "+4€1", "x"]:
        assert restorer.read(written) == best_reading(model, written)


def test_a_rare_language_is_learned_from_a_large_table(spark, tmp_path):
    rows = [(i, f"the house and the garden with a window they were painting {i}", "en") for i in range(3000)]
    rows += [(i, f"das haus und der garten mit einem fenster die nicht gestrichen wurden {i}", "de") for i in range(3000, 3012)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.identify_languages(spark, str(tmp_path), most_labels=50)
    assert found.where("doc_id >= 3000 and lang_pred = 'de'").count() == 12
    assert found.where("lang_pred = 'en'").count() == 3000


def test_languages_of_empty_tables_long_texts_and_repeated_rows(spark):
    rows = [(i, f"the house and the garden with a window they were painting {i}", "en") for i in range(40)]
    rows += [(i, f"das haus und der garten mit einem fenster die nicht gestrichen wurden {i}", "de") for i in range(40, 80)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "und das haus mit dem garten " * 40_000)] + [(2, "the garden and the house")] * 2
                                  + [(3, None), (3, "12 !")], "doc_id long, text string")
    found = language.predict_languages(texts, model)
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found.collect()) == [
        (1, "de"), (2, "en"), (2, "en"), (3, "und"), (3, "und")]
    assert language.predict_languages(texts.limit(0), model).count() == 0
