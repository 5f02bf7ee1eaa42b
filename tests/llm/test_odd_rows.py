"""Every corpus job over nulls, empty and long texts, repeated rows, empty tables and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import decontamination, language, licenses, line_dedup, lm_scoring, mixing, nearest, passages, simhash, toxicity

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "key string, row long, words string, hash int, score double, label string, tokens int, epoch int, component string"
)

#: Made up for the tests.
PROSE = {
    "en": "the cat and the dog went to the old house with the red door",
    "de": "der hund und die katze gingen zu dem alten haus mit der roten tür",
}


def documents(spark, empty=False):
    rows = [(i, f"{PROSE[lang]} {i}.\nsame line everywhere", lang, f"s{i % 3}", 70) for i in range(40) for lang in ["de" if i % 2 else "en"]]
    rows += [(None, None, None, None, None), (100, None, "en", "s1", None), (101, "", None, "s1", 0), (102, " \n\n ", "de", None, 4), (103, "12 34 !?", "en", "s1", 8)]
    rows += [rows[0], rows[0], (104, "long word " * 30_000 + "end", "en", "s2", 300_003), (None, "the cat without an id", "en", "s1", 21)]
    extra = ("x", 1, "y", 2, 0.5, "z", 3, 4, "c")
    return spark.createDataFrame([] if empty else [r + extra for r in rows], SCHEMA)


def labels(spark, docs):
    return docs.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 1).when(F.col("doc_id") % 5 == 1, None).otherwise(0).alias("toxic")).distinct()


def benchmark(spark):
    return spark.createDataFrame([(1, PROSE["en"]), (2, None), (3, ""), (None, "too short"), (4, PROSE["en"])], "item_id long, text string")


def lm(docs):
    encoded = lm_scoring.encode(docs)
    return lm_scoring.score(encoded, lm_scoring.count_words(encoded), lm_scoring.train(encoded, rounds=1))


PER_DOCUMENT = {
    "lm": lm,
    "licenses": licenses.scan_licenses,
    "toxicity": lambda docs: toxicity.score(docs, toxicity.train(docs, labels(docs.sparkSession, docs))),
    "language": lambda docs: language.identify(docs, language.train(docs)),
    "lines": line_dedup.digest,
    "simhash": simhash.near_duplicate_groups,
    "passages": passages.digest,
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, name):
    docs = documents(spark)
    found = PER_DOCUMENT[name](docs)
    assert sorted(r[0] or -1 for r in found.select("doc_id").collect()) == sorted(r[0] or -1 for r in docs.select("doc_id").collect())
    assert PER_DOCUMENT[name](documents(spark, empty=True)).collect() == []


@pytest.mark.parametrize("stage", range(5))
def test_stages_keep_the_columns(spark, stage, tmp_path):
    benchmark(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark)
    name, function = corpus_pipeline.STAGES[stage]
    kept = function(spark, docs, str(tmp_path))
    rows = kept.collect()
    assert kept.columns[: len(docs.columns)] == docs.columns
    assert function(spark, documents(spark, empty=True), str(tmp_path)).collect() == []
    ids = [r["doc_id"] for r in rows]
    if name == "language":
        assert not {100, 101, 102, 103} & set(ids) and ids.count(0) == 3 and 104 in ids
    if name == "line_dedup":
        assert len(ids) == docs.count() and next(r for r in rows if r["doc_id"] == 1)["text"] == f"{PROSE['de']} 1."
        assert next(r for r in rows if r["doc_id"] == 1)["n_chars"] == len(f"{PROSE['de']} 1.")
    if name == "near_duplicates":
        assert len(ids) == len(set(ids)) and 104 in ids
    if name == "decontamination":
        assert not set(range(0, 40, 2)) & set(ids) and {1, 3, 100, 101, 104} <= set(ids)
    if name == "mix":
        assert ids and not {100, 101, 102} & set(ids)


def test_leaks_of_the_same_passage(spark):
    found = decontamination.find_passages(documents(spark), benchmark(spark), block_seeds=7)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, j) for i in range(0, 40, 2) for j in (1, 4)}


def test_leaks_of_short_items(spark):
    item = "a b c d e f g h i j".split()
    texts = [" ".join("x" if k in changed else w for k, w in enumerate(item)) for changed in ((3, 4), (5, 7), (2, 5, 8))]
    docs = spark.createDataFrame(list(enumerate([*texts, "One, two three!", "so one two three", "one two four", "Four.", ""])), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "one two three"), (3, ""), (4, "four")], "item_id long, text string")
    found = decontamination.find_passages(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 1), (1, 1), (3, 2), (6, 4)}


def test_a_word_of_the_benchmark_empties_no_corpus(spark):
    docs = spark.createDataFrame([(k, f"yes, text {k} of a made-up corpus says yes") for k in range(50)] + [(50, "Yes!")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes")], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()) == list(range(50))


def test_mix_of_an_empty_corpus(spark):
    docs = documents(spark, empty=True)
    assert mixing.choose(docs, F.lit("all"), F.length("text"), weights={}).collect() == []


def test_odd_vectors_take_no_part(spark):
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(12)]
    rows += [(20, None), (21, [0.0, 0.0, 0.0]), (22, [float("nan"), 1.0, 1.0]), (23, [float("inf"), 1.0, 1.0]), (24, [None, 1.0, 1.0]), (25, [1.0]), (3, [3.0, 1.0, 2.0])]
    vectors = spark.createDataFrame([r + (1,) for r in rows], "vec_id long, embedding array<float>, score int")
    index, centre = nearest.build_index(vectors)
    found = nearest.search(index, centre, index.where("vec_id = 5"), count=3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(4, 1.0), (6, 1.0), (3, 2.0)]
    empty, centre = nearest.build_index(vectors.where("false"))
    assert nearest.search(empty, centre, empty).collect() == []
