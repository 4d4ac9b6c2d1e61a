"""Toxicity scores from gradient-boosted trees over dense text features.

The features are rates that hold for a text of any length: words of a known
insult list and of a lexicon learned from labelled texts, second-person words
near them, capitals, exclamation, and letters disguised by digits or symbols.
Isotonic regression turns the trees' output into a probability. Lexicon, trees
and calibration learn from separate parts of the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from launchsieve.llm.scratch import Scratch
from launchsieve.llm.textbytes import LOWER, Slice, rolling, slices, span_hash, words

#: Common insults in English, matched as whole words in either case.
INSULTS = (
    "bastard", "clown", "coward", "creep", "crap", "disgusting", "dumb", "dumbass", "fool", "freak", "garbage", "idiot", "idiotic", "imbecile",
    "jerk", "liar", "loser", "moron", "moronic", "pathetic", "pig", "scum", "shut", "sick", "stupid", "trash", "ugly", "vermin", "worthless",
)
SECOND_PERSON = ("u", "ur", "you", "your", "yours", "yourself", "youre", "tu", "te", "du", "dich", "dir", "vous", "toi", "usted")
#: Labelled texts that training uses at most, about; drawn by a hash of doc_id.
TRAINING_ROWS = 40_000
#: Learned word beginnings: at most this many, each in at least this many toxic texts and this many times likelier there.
LEXICON_ENTRIES, LEXICON_TEXTS, LEXICON_ODDS = 5_000, 4, 15.0
_BEGINNINGS = (4, 5, 6, 7, 64)
_NEAR_WORDS = 4
FEATURES = ["insults", "learned", "learned_hits", "insult_hits", "addressed", "capitals", "exclaims", "disguised", "words"]

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


def _codes(entries: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer("".join(entries).encode(), np.uint8)
    ends = np.cumsum([len(x) for x in entries])
    return np.sort(span_hash(rolling(data), np.concatenate([[0], ends[:-1]]), ends))


def _within(codes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    if not len(entries):
        return np.zeros(len(codes), bool)
    return entries[np.minimum(np.searchsorted(entries, codes), len(entries) - 1)] == codes


def _beginnings(part: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document, hash) of the first letters of each word, one length at a time; whole words come last."""
    found, sums = words(part, _LETTERS), rolling(LOWER[part.data])
    for size in _BEGINNINGS:
        long = found.end - found.start >= min(size, 4)
        yield found.doc[long], span_hash(sums, found.start[long], np.minimum(found.end, found.start + size)[long])


def _word_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word beginning occurs."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        for part in slices(batch.column("text")):
            own = toxic[part.first : part.last]
            seen = [np.unique(np.stack([doc.astype(np.uint64), code]), axis=1) for doc, code in _beginnings(part)]
            pairs = np.unique(np.concatenate(seen, axis=1), axis=1)
            code, of = np.unique(pairs[1], return_inverse=True)
            hit = np.bincount(of, own[pairs[0].astype(np.int64)], minlength=len(code)).astype(np.int64)
            yield pa.record_batch([pa.array(code.view(np.int64)), pa.array(hit), pa.array(np.bincount(of, minlength=len(code)) - hit)], ["code", "toxic", "other"])


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of word beginnings that mark toxic texts of ``labelled`` (text, toxic); at most LEXICON_ENTRIES."""
    sizes = labelled.agg(F.sum(F.expr("if(toxic = 1, 1, 0)")), F.count("*")).first()
    toxic, other = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    counts = labelled.select("text", "toxic").mapInArrow(_word_labels, "code long, toxic long, other long").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = (F.col("toxic") / F.lit(toxic + 1.0)) / ((F.col("other") + 0.5) / F.lit(other + 1.0))
    best = counts.where(F.col("toxic") >= LEXICON_TEXTS).withColumn("odds", odds).where(F.col("odds") >= LEXICON_ODDS)
    rows = best.orderBy(F.desc(F.col("toxic") * F.log("odds")), "code").limit(LEXICON_ENTRIES).collect()
    return np.sort(np.array([r.code for r in rows], np.int64).view(np.uint64))


def _features(lexicon: np.ndarray, columns: list[str]):
    insults, second = _codes(INSULTS), _codes(SECOND_PERSON)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for part in slices(batch.column("text")):
                n, data = part.last - part.first, part.data
                found = words(part, _LETTERS)
                count = np.bincount(found.doc, minlength=n)
                known = _within(found.hash, insults)
                learned = np.zeros(n)
                for doc, code in _beginnings(part) if len(lexicon) else ():
                    learned += np.bincount(doc, _within(code, lexicon), minlength=n)
                at, you = np.flatnonzero(known), np.flatnonzero(_within(found.hash, second))
                near = np.zeros(len(at), bool)
                if len(you):
                    k = np.searchsorted(you, at)
                    for other in (you[np.minimum(k, len(you) - 1)], you[np.maximum(k - 1, 0)]):
                        near |= (abs(other - at) <= _NEAR_WORDS) & (found.doc[other] == found.doc[at])
                of = np.repeat(np.arange(n), np.diff(part.offsets))
                letter = _LETTERS[data]
                disguised = np.zeros(len(data), bool)
                disguised[1:-1] = ~letter[1:-1] & letter[:-2] & letter[2:] & (data[1:-1] > 32) & (data[1:-1] != 39) & (data[1:-1] != 45)
                size, hits = np.maximum(count, 1), np.bincount(found.doc, known, minlength=n)
                blocks.append(np.stack([
                    hits / size, learned / size, np.log1p(learned), np.log1p(hits), np.bincount(found.doc[at], near, minlength=n) / size,
                    np.bincount(of, (data >= 65) & (data <= 90), minlength=n) / np.maximum(np.bincount(of, letter, minlength=n), 1),
                    np.bincount(of, data == 33, minlength=n) / size, np.bincount(of, disguised, minlength=n) / size, np.log1p(count),
                ]))
            values = np.concatenate(blocks, axis=1) if blocks else np.zeros((len(FEATURES), 0))
            yield pa.record_batch([*[batch.column(c) for c in columns], *map(pa.array, values)], [*columns, *FEATURES])

    return run


def text_features(documents: DataFrame, lexicon: np.ndarray, columns: list[str]) -> DataFrame:
    """``columns`` of ``documents`` and the dense features of ``text``; a null text counts as empty."""
    schema = StructType([*documents.select(*columns).schema.fields, *[StructField(x, DoubleType()) for x in FEATURES]])
    return documents.select("text", *columns).mapInArrow(_features(lexicon, columns), schema)


def score_toxicity(documents: DataFrame, labels: DataFrame, trained_on: Column) -> DataFrame:
    """(doc_id, score) of every row of ``documents``; see ``score_rows``."""
    return score_rows(documents, labels, trained_on, ["doc_id"]).select("row.doc_id", "score")


def score_rows(documents: DataFrame, labels: DataFrame, trained_on: Column, columns: list[str]) -> DataFrame:
    """(row, score) of every row of ``documents`` (doc_id, text): ``columns`` as a struct, and the probability of a toxic label.

    Learns from ``labels`` (doc_id, toxic) of the documents where ``trained_on``
    holds; null labels are ignored. Where these hold no toxic or no other text,
    every score is their share of toxic texts (0 without labels). Rows are kept
    one to one, empty texts too; an empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    # Both sides are thinned out before the join, so that only the sample's texts move.
    drawn = documents.where(trained_on & chosen).select("doc_id", "text").join(labels.where(chosen), "doc_id")
    drawn = scratch.store(drawn.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(10)).cast("int")), "labelled")
    kinds = {r.toxic: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    rows = documents.select("text", F.struct(*columns).alias("row"))
    if len(kinds) < 2:
        return rows.select("row", F.lit(1.0 if 1 in kinds else 0.0).alias("score"))
    lexicon = learn_lexicon(drawn.where("part < 5"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = assembler.transform(scratch.store(text_features(drawn, lexicon, ["toxic", "part"]), "features").coalesce(2)).cache()
    fit_on = known.where("part between 5 and 8")
    if fit_on.select("toxic").distinct().count() < 2:
        fit_on = known
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.4, seed=1, cacheNodeIds=False).fit(fit_on)
    raw = vector_to_array("probability")[1].alias("raw")
    held = trees.transform(known.where("part >= 5")).select(raw, F.col("toxic").cast("double").alias("toxic"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(held)
    known.unpersist()
    every = assembler.transform(text_features(rows, lexicon, ["row"]))
    return calibration.transform(trees.transform(every).select("row", raw)).select("row", "score")
