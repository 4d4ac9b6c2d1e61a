"""Every stage of the corpus preparation on small made-up rows: nulls, repeats, ties, clashing columns, empty tables."""

import random

import pytest

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, score string, row string, name string, slot string, words string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 6)))
    texts = [" ".join(word() for _ in range(40)) for _ in range(60)]
    texts[10] = texts[9] + "  "
    texts[11] = texts[9].replace(" ", "\t")
    texts[13] = texts[12] + " end"
    # Made-up toxic texts.
    for i in range(40, 60):
        texts[i] += " idiot moron scum you idiot"
    return texts


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, ("a", "b", None)[i % 3], "xx", len(t), t, *["clash"] * 5) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (70, None, None, None, None, *[None] * 5), (71, "a", None, 0, "", *[None] * 5), (None, "a", None, 3, "no id", *[None] * 5)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 40)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_works_on_what_the_one_before_kept(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "packing" or docs.columns == columns
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    clean = [*range(40), 70, 71, None]
    assert sorted(ids["toxicity"], key=str) == sorted([*clean, 3, 3], key=str)
    # 9 has fewer code points than 10, 70 and 71 are both empty.
    assert sorted(ids["exact dedup"], key=str) == sorted(set(clean) - {9, 11, 71}, key=str)
    assert sorted(ids["near dedup"], key=str) == sorted(set(clean) - {9, 11, 71, 13}, key=str)
    assert set(ids["mixing"]) <= set(ids["near dedup"]) and max(map(ids["mixing"].count, ids["mixing"])) <= 2
    assert sorted(ids["packing"], key=str) == sorted(ids["mixing"], key=str)


def test_texts_of_one_id_are_told_apart(spark, folder):
    docs = spark.createDataFrame([(1, "longer text "), (2, "longertext"), (2, "other")], "doc_id long, text string")
    kept = dict(STAGES)["exact dedup"](spark, docs, folder)
    assert sorted(map(tuple, kept.collect())) == [(1, "longer text "), (2, "other")]


def test_no_documents(spark, folder, tmp_path):
    none = str(tmp_path)
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{none}/{table}.parquet")
    assert run(spark, none).count() == 0
