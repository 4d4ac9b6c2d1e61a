"""Spelling variants against brute force on words made up for the test."""

import collections
import random

from pyspark.sql import functions as F

from launchsieve.llm import spelling


def _edits(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts):
    near = {w: [v for v in counts if _edits(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def test_variants_equal_brute_force_with_crowded_lists(spark, monkeypatch):
    monkeypatch.setattr(spelling, "RARE", 3)
    draw = random.Random(5)
    words = {"".join(draw.choice(["an", "ti", "o", "é", "ss"]) for _ in range(draw.randint(3, 7))) for _ in range(400)}
    words |= {"a" * n for n in range(5, 12)} | {"x" * 3000, "x" * 3001, "abcde", "abcdf", "bcdef"}
    counts = {w: draw.choice([3, 3, 4, 6, 8, 20, 50]) for w in words if len(w) >= 5}
    rows = [(w, n) for w, n in counts.items()] + [("rare", 9), ("seldom", 2), (None, 5)]
    runs = spark.createDataFrame(rows, "word string, times int").withColumn("n", F.explode(F.sequence(F.lit(1), "times")))
    found = {r["word"]: tuple(r[1:]) for r in spelling.spelling_variants(runs.repartition(3)).collect()}
    assert found == _expected(counts)


def test_letter_runs_keep_repeats_and_skip_missing_texts(spark):
    docs = spark.createDataFrame([(1, "The the ÉTÉ x9y", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    found = collections.Counter(tuple(r) for r in spelling.letter_runs(docs).collect())
    assert found == {(1, "the"): 2, (1, "ÉtÉ"): 1, (1, "x"): 1, (1, "y"): 1}


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
