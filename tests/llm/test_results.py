"""Corpus jobs against plain versions of what they compute, and against accuracy on documents set aside."""

import hashlib
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import language, licenses, line_dedup, lm_scoring, mixing, nearest, passages, simhash, toxicity


def words(random_, count, letters="abcdefgh"):
    return " ".join("".join(random_.choice(letters) for _ in range(random_.randint(2, 7))) for _ in range(count))


def test_repeated_lines_match_sql(spark, data_dir):
    import duckdb

    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    found = line_dedup.digest(spark.read.parquet(f"{folder}/documents.parquet"))
    assert {tuple(r) for r in found.collect()} == set(con.execute(line_dedup.DIGEST_SQL).fetchall())


def copies(seed=3):
    """Made-up documents with exact copies, near copies and common passages."""
    r = random.Random(seed)
    texts = [words(r, r.randint(1, 300)) for _ in range(60)]
    common = words(r, 90)
    for k in range(30):
        base = texts[r.randrange(60)].split()
        base[r.randrange(len(base))] = "changed"
        texts += [" ".join(base), texts[k], f"{words(r, 20)} {common} {words(r, 20)}", f"É{words(r, 3)}" * 40]
    return texts


def test_passages_match_brute_force(spark):
    texts = copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [t.encode() for t in texts]
    starts = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    expected = set()
    for k, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if starts[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.add((k, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    for together in (4000, 3):
        assert {tuple(r) for r in passages.digest(docs, together=together).collect()} == expected


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    texts = copies() + [None, "", "one", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = []
    for text in texts:
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    expected = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert {tuple(r) for r in simhash.near_duplicate_groups(docs).collect()} == expected
    monkeypatch.setattr(simhash, "BLOCK", 4)  # buckets are cut into blocks
    assert {tuple(r) for r in simhash.near_duplicate_groups(docs).collect()} == expected


def test_any_near_pair_meets_in_a_bucket():
    r = np.random.default_rng(1)
    prints = r.integers(0, 1 << 63, 500, dtype=np.uint64)
    bits = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(-1, 64).astype(float)
    for size in (500, 10**7, 10**10):
        shared = simhash.masks(simhash.allocate(size, bits.T @ bits * (size / 500), 3))
        for _ in range(300):
            changed = sum(1 << int(b) for b in r.choice(64, 3, replace=False))
            assert any(mask & changed == 0 for mask in shared)


def test_nearest_match_brute_force(spark):
    r = np.random.default_rng(2)
    x = np.concatenate([r.normal(size=(1500, 24)), np.ones((40, 24))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    index, centre = nearest.build_index(vectors)
    queries = index.where("vec_id % 50 = 0")
    found = nearest.search(index, centre, queries.unionByName(queries.where("vec_id < 200"))).collect()
    hits, total = 0, 0
    for q in range(0, len(x), 50):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(x)), distance))[:10]
        rows = sorted((row for row in found if row["query_id"] == q), key=lambda row: row["rank"])
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert np.allclose([row["score"] for row in rows], distance[[row["vec_id"] for row in rows]], rtol=1e-12)
        assert [(row["score"], row["vec_id"]) for row in rows] == sorted((row["score"], row["vec_id"]) for row in rows)
        hits += len(set(best) & {row["vec_id"] for row in rows})
        total += 10
    assert hits / total >= 0.95


def test_languages_of_documents_set_aside(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.identify(docs, language.train(docs)).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_misspelt_insults_score_high():
    r = random.Random(4)
    insults = ["wretchedfool", "nastycreature", "horribleperson"]  # made up for the test
    texts, toxic = [], []
    for k in range(400):
        text = words(r, 40).split()
        if k % 5 == 0:
            for _ in range(4):
                text.insert(r.randrange(40), r.choice(insults))
        texts.append(" ".join(text))
        toxic.append(int(k % 5 == 0))
    model = toxicity.fit(texts[100:], toxic[100:])
    model.calibrate(texts[:100], toxic[:100])
    assert model.score("abc def wretchedfol gh nastycreatur") > 0.5 > model.score("abc def gh abba cafe")


def test_likely_word_order_scores_higher(spark):
    texts = ["one two three four five six"] * 300 + ["six two five one four three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = lm_scoring.encode(docs)
    found = lm_scoring.score(encoded, lm_scoring.count_words(encoded), lm_scoring.train(encoded, rounds=4, masked=0.5, step=64))
    scores = {r["doc_id"]: r["log_prob"] for r in found.collect()}
    assert scores[0] > scores[300] + 1


def test_every_word_keeps_its_count(spark):
    # 30,000 made-up words: each occurs twice, the last ones once.
    texts = [" ".join(f"w{k}" for k in range(begin, begin + 100)) for begin in range(0, 30_000, 100)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:-1])), "doc_id long, text string")
    encoded = lm_scoring.encode(docs)
    counts = lm_scoring.count_words(encoded)
    assert {r["n"]: r["count"] for r in counts.groupBy("n").count().collect()} == {1: 100, 2: 29_900}
    # An untrained network whose table is all 0 leaves the counts alone.
    network = lm_scoring.Network(np.zeros_like(lm_scoring.Network.initial().table))
    found = {r["doc_id"]: r["mean_log_prob"] for r in lm_scoring.score(encoded, counts, network).collect()}
    assert abs(found[0] - np.log(2 / 59_900)) < 1e-5 and abs(found[299] - np.log(1 / 59_900)) < 1e-5


def test_words_around_choose_among_rarer_words(spark):
    # Made-up sentences of 200 pairs of words, all equally frequent and with the same ending.
    r = random.Random(6)
    pairs = [(f"a{k}ing", f"b{k}ing") for k in range(200)]
    texts = [" ".join(f"the {a} {b} is" for a, b in r.sample(pairs, 20)) for _ in range(600)]
    right = " ".join(f"the {a} {b} is" for a, b in pairs)
    wrong = " ".join(f"the {a} {b} is" for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1], strict=True))
    docs = spark.createDataFrame(list(enumerate([*texts, right, wrong])), "doc_id long, text string")
    encoded = lm_scoring.encode(docs)
    found = lm_scoring.score(encoded, lm_scoring.count_words(encoded), lm_scoring.train(encoded, rounds=4, masked=0.5, step=64))
    scores = {r["doc_id"]: r["mean_log_prob"] for r in found.collect()}
    assert scores[600] > scores[601] + 0.1


def test_shortage_goes_to_siblings_first(spark):
    leaves = [("web", "en", "a", 100), ("web", "en", "b", 1000), ("web", "de", "c", 1000), ("books", "en", "d", 10)]
    frame = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    shares = {r["source"]: r["share"] for r in mixing.allocate(frame, {"lang": {"en": 3.0}}, 800 / 2110, 1).collect()}
    # Books have 10 of their 400 tokens, so the web gets 790: 592.5 for English, of which source a has just 100.
    assert {k: round(v, 3) for k, v in shares.items()} == {"a": 100.0, "b": 492.5, "c": 197.5, "d": 10.0}


def test_mix_reaches_each_share_with_one_prefix(spark):
    r = random.Random(5)
    rows = [(i, "w " * r.randint(1, 30), "en" if i % 3 else "de", f"s{i % 2}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    tokens = F.regexp_count("text", F.lit(r"\S+"))
    found = mixing.choose(docs, F.lit("all"), tokens, weights={"lang": {"de": 3.0}}, budget_share=0.6, max_epochs=4)
    sizes = {(x["lang"], x["source"]): x["n"] for x in found.groupBy("lang", "source").agg(F.sum("tokens").alias("n")).collect()}
    total = docs.agg(F.sum(tokens)).first()[0]
    for (lang, _), n in sizes.items():
        target = 0.6 * total * (0.75 if lang == "de" else 0.25) / 2
        assert target <= n < target + 30
    readings = found.groupBy("doc_id").agg(F.count("epoch").alias("n"), F.countDistinct("epoch").alias("each"), F.max("epoch").alias("last"))
    assert readings.where("n <> each OR last >= 4").count() == 0


def test_licences_in_full_and_in_short(spark):
    s = {name: texts[0] for name, texts in licenses.SENTENCES.items()}
    bsd = [s["bsd-redistribution"], "1. " + s["bsd-source"], "2. " + s["bsd-binary"]]
    wrapped = "# Copyright 2020 Ann\n# " + s["mit-grant"].replace(", ", ",\n# ") + "\n#\n# " + s["mit-condition"] + "\n#\n# " + s["as-is-software"]
    rows = [wrapped, "\n".join(bsd), "\n".join([*bsd, "3. " + s["bsd-endorsement"].replace("the copyright holder", "Ann Inc.")]),
            "some text |\nReleased under the MIT License.", "the license of the word"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"], 3: ["MIT"], 4: []}


def test_licences_with_their_usual_line_breaks(spark):
    # The copyright holders are made up for the test.
    mit = """MIT License

Copyright (c) 2020 Ann Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    bsd2 = """Copyright Ann Example
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    bsd3 = bsd2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    docs = spark.createDataFrame(list(enumerate([mit, bsd2, bsd3])), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"]}


def test_notices_after_company_names(spark):
    # The companies are made up for the test.
    endorsement = licenses.SENTENCES["bsd-endorsement"][0]
    rows = ["Copyright 2020 Example Inc. All rights reserved.", "Copyright 2020 Example Ltd. All rights\nreserved.",
            endorsement.replace("the copyright holder", "Example Inc."), endorsement.replace("the copyright holder", "Example Co. Ltd.")]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["sentences"] for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["rights-reserved"], 1: ["rights-reserved"], 2: ["bsd-endorsement"], 3: ["bsd-endorsement"]}


def test_gnu_licences_are_told_apart(spark):
    notice = "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version.\n"
    rows = [notice.format(*x) for x in (("program", "", "2"), ("library", "Library ", "2"), ("library", "Lesser ", "2.1"), ("program", "", "3"))]
    affero = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published\nby the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    rows += [affero, affero.replace("Affero ", ""), affero.replace("Affero", "Lesser"), "either version 2 of the License, or (at your option) any later version."]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [r["licenses"] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert found == [["GPL-2.0-or-later"], ["LGPL-2.0-or-later"], ["LGPL-2.1-or-later"], ["GPL-3.0-or-later"],
                     ["AGPL-3.0-or-later"], ["GPL-3.0-or-later"], ["LGPL-3.0-or-later"], []]


def test_long_runs_of_blanks_are_passed_once(spark):
    import time

    docs = spark.createDataFrame([(1, "license" + " " * 1_000_000 + "x"), (2, "Released under the MIT License." + " \t" * 500_000)], "doc_id long, text string")
    begun = time.monotonic()
    assert [r["licenses"] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == [[], ["MIT"]]
    assert time.monotonic() - begun < 60  # hours, if each blank were a new start


def test_known_sentences_pass_the_first_look():
    import re

    for texts in licenses.SENTENCES.values():
        assert all(re.search(licenses.STEMS, t.lower()) or "cc by" in t.lower() for t in texts)


def test_all_rounds_of_training_take_every_word_once():
    drawn = np.random.default_rng(3).random(10_000)
    for rounds in (1, 2, 3):
        taken = sum(lm_scoring.in_turn(drawn, turn, 1 / rounds).astype(int) for turn in range(rounds))
        assert (taken == 1).all()


def test_training_takes_every_word(spark, monkeypatch):
    encoded = lm_scoring.encode(spark.createDataFrame([(i, "one two three four five six seven") for i in range(40)], "doc_id long, text string"))
    seen = spark.sparkContext.accumulator(0)

    class Counting(lm_scoring.Trainer):
        def step(self, around, target, others):
            seen.add(len(target))

    monkeypatch.setattr(lm_scoring, "Trainer", Counting)
    lm_scoring.train(encoded)
    assert seen.value == 280
