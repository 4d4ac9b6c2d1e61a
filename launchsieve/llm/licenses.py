"""Licence scan with a positional index of rare words.

The words of known licence notices are posted with their position in the notice.
A file's rarest licence words (highest IDF over all files) are looked up first;
postings that agree on where the notice would begin are intersected, and a
notice counts only where its key phrase stands word for word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.scratch import Scratch

#: Label, notice and key phrase. A dot stands for any one word (common words are not indexed).
NOTICES = [
    ("mit", "released . . mit license", "mit license"),
    ("apache", "licensed . . apache license version 2 0", "apache license"),
    ("gpl", "licensed . . gnu general public license version", "general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mpl", "subject . . terms . . mozilla public license", "mozilla public license"),
    ("bsd", "redistribution . . . source . binary forms", "redistribution . . . source . binary forms"),
    ("cc-by", "licensed under cc by", "under cc by"),
    ("cc-nc", "licensed . cc . nc 4 0", "cc . nc"),
    ("creative-commons", "creative commons attribution license", "creative commons"),
    ("mit-text", "permission . hereby granted free . charge", "hereby granted free"),
    ("proprietary", "all rights reserved", "rights reserved"),
]
#: Labels whose key phrases are counted and located.
BASE_LABELS = ("mit", "apache", "gpl")
#: What stands between words once A-Z are lower-cased.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _postings() -> list[tuple[str, str, int, bool, int]]:
    """(label, word, offset from the key phrase, in the key phrase, indexed words of the key phrase)."""
    rows = []
    for label, notice, phrase in NOTICES:
        words, key = notice.split(), phrase.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        need = sum(w != "." for w in key)
        rows += [(label, w, i - start, start <= i < start + len(key), need) for i, w in enumerate(words) if w != "."]
    return rows


def find_licenses(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts per row, and every place where a notice's key phrase stands.

    ``documents`` needs doc_id and text. The first result has (row, doc_id,
    n_words), the second (row, label, at, score): ``at`` is the key phrase's first
    word and ``score`` the share of the notice, weighted by IDF, found around it.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "licence-scan")
    postings = _postings()
    known = ", ".join(f"'{w}'" for w in sorted({p[1] for p in postings}))
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), GAP)
    docs = documents.select("doc_id", words.alias("words"), F.monotonically_increasing_id().alias("row"))
    # A text that begins or ends with a gap has an empty string there.
    lead, trail = "if(words[0] = '', 1, 0)", "if(size(words) > 1 and words[size(words) - 1] = '', 1, 0)"
    docs = docs.select(
        "row", "doc_id", F.expr(f"cast(size(words) - {lead} - {trail} as long)").alias("n_words"),
        F.expr(f"if(exists(words, w -> w in ({known})), filter(transform(words, (w, i) -> struct(i - {lead} as at, w as word)), x -> x.word in ({known})), null)").alias("hits"),
    )
    docs = scratch.store(docs, "words")
    found = docs.where("size(hits) > 0").select("row", F.inline("hits"))
    index = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(w).alias("word"), F.lit(offset).alias("offset"), F.lit(key).alias("key"), F.lit(need).alias("need"))
        for label, w, offset, key, need in postings
    ])))
    files = docs.agg(F.count("*").alias("files"))
    idf = found.groupBy("word").agg(F.count_distinct("row").alias("n")).join(files, F.lit(True)).select("word", F.log((F.col("files") + 1) / F.col("n") + 1).alias("idf"))
    index = index.join(idf, "word")
    totals = index.groupBy("label").agg(F.sum("idf").alias("total"), F.max_by("word", F.when(F.col("key"), F.col("idf"))).alias("rarest"))
    index = index.join(totals, "label").withColumn("rare", F.col("key") & (F.col("word") == F.col("rarest")))
    return docs.select("row", "doc_id", "n_words"), match_notices(found, index)


def match_notices(found: DataFrame, index: DataFrame) -> DataFrame:
    """(row, label, at, score): places of key phrases among the words ``found`` (row, at, word).

    ``index`` holds each notice's postings. Those marked ``rare`` propose places;
    the other words are looked up only where a proposed place expects them.
    """
    places = found.join(index.where("rare"), "word").select("row", "label", (F.col("at") - F.col("offset")).alias("start")).distinct()
    expected = places.join(index, "label").withColumn("at", F.col("start") + F.col("offset"))
    agreed = expected.join(found, ["row", "at", "word"]).groupBy("row", "label", "start").agg(
        F.sum(F.col("key").cast("int")).alias("matched"), F.max("need").alias("need"), (F.sum("idf") / F.max("total")).alias("score")
    )
    return agreed.where("matched = need").select("row", "label", F.col("start").alias("at"), "score")


def license_report(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` with its licence phrases and labels.

    n_base counts the places of the BASE_LABELS phrases, first_word and last_word
    are their smallest and largest word positions (null without any), base_labels
    and labels are sorted and comma-joined, and score is the best notice's share
    found (0 to 1). A null text counts as empty; an empty table gives an empty result.
    """
    docs, places = find_licenses(documents)
    base = F.col("label").isin(*BASE_LABELS)
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    found = places.groupBy("row").agg(
        F.sum(base.cast("long")).alias("n_base"),
        F.min(F.when(base, F.col("at"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("at"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.least(F.max("score"), F.lit(1.0)).alias("score"),
    )
    return docs.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
