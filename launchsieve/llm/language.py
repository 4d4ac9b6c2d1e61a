"""Language identification by prediction by partial matching (PPM).

Each language has a context tree over bytes: how often each byte follows each
context of up to ``MAX_ORDER`` bytes. The code length of a text is exact: a byte
seen in its longest context costs its share there; any other byte first pays the
context's escape and is coded one byte of context shorter, without the bytes
already ruled out. The language with the shortest code wins. The statistics are
frozen after training, so every cost is computed once and scoring is lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.textbytes import LOWER, slices

MAX_ORDER = 3
#: Training text per language, in characters; documents are drawn by a hash of their text.
SAMPLE_CHARS = 2_000_000
UNKNOWN = "und"

_COUNTS = "lang string, size int, gram long, seen long"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


class Lookup:
    """Finds 64-bit keys in a fixed set, vectorised: colliding keys move on to a smaller table."""

    def __init__(self, keys: np.ndarray):
        self.tables, left = [], np.arange(len(keys))
        self.keys = np.concatenate([keys, [np.uint64(0xFFFFFFFFFFFFFFFF)]])
        while len(left):
            bits, odd = max(4, int(4 * len(left)).bit_length()), np.uint64(0x9E3779B97F4A7C15 + 2 * 7919 * len(self.tables))
            at = ((keys[left] * odd) >> np.uint64(64 - bits)).astype(np.int64)
            table = np.full(1 << bits, len(keys), np.int32)
            table[at] = left
            self.tables.append((odd, np.uint64(64 - bits), table))
            left = left[table[at] != left]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        left = None
        for odd, shift, table in self.tables:
            asked = keys if left is None else keys[left]
            at = table[(asked * odd) >> shift]
            hit = self.keys[at] == asked
            if left is None:
                out = np.where(hit, at, np.int32(-1))
                left = np.flatnonzero(~hit)
            else:
                out[left[hit]] = at[hit]
                left = left[~hit]
        return out


class ContextModel(NamedTuple):
    """Costs in bits per language of every known gram, by length, and the price of leaving its context."""

    languages: list[str]
    grams: list[Lookup]
    costs: list[np.ndarray]
    contexts: list[Lookup]
    leaving: list[np.ndarray]

    def cost(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Code length of the last byte of each gram after the ``order`` bytes before it, per language."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        at = self.grams[order].find(grams)
        out = self.costs[order][at]
        missed = np.flatnonzero(at < 0)
        if len(missed):
            rest = grams[missed]
            left = self.leaving[order][self.contexts[order].find(rest >> np.uint64(8))]
            out[missed] = left + self.cost(rest & np.uint64((1 << 8 * order) - 1), order - 1)
        return out


def _normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased letters with single spaces between words, each document led by spaces; its scored positions and document."""
    data = LOWER[data]
    accent = np.zeros(len(data), bool)
    accent[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data[accent] += 32
    data[~_LETTER[data]] = 32
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    data, doc = data[keep], doc[keep]
    at = np.arange(len(data)) + (doc + 1) * MAX_ORDER
    out = np.full(len(data) + MAX_ORDER * (len(offsets) - 1), 32, np.uint8)
    out[at] = data
    return out, at, doc


def _grams(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    code = np.zeros(len(at), np.uint64)
    for k in range(size - 1, -1, -1):
        code = (code << np.uint64(8)) | data[at - k]
    return code


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram of up to MAX_ORDER + 1 bytes occurs, per language."""
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for part in slices(batch.column("text")):
            data, at, doc = _normalised(part.data, part.offsets)
            named = languages[part.first : part.last]
            for lang in set(named):
                own = at[(named == lang)[doc]]
                for size in range(1, MAX_ORDER + 2):
                    gram, seen = np.unique(_grams(data, own, size), return_counts=True)
                    yield pa.record_batch(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(np.full(len(gram), size, np.int32)), pa.array(gram.view(np.int64)), pa.array(seen.astype(np.int64))],
                        ["lang", "size", "gram", "seen"],
                    )


def _tree(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list, list]:
    """Costs of a language's own grams and contexts from its counts by order."""
    costs, leaving = [], []
    for order, (gram, seen) in enumerate(counts):
        context, of = np.unique(gram >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(of, seen), np.bincount(of)
        if order:
            shorter, lower = counts[order - 1][0], costs[order - 1][1]
            below = 2.0 ** -lower[np.searchsorted(shorter, gram & np.uint64((1 << 8 * order) - 1))]
        else:
            below = np.full(len(gram), 1 / 256)
        left = np.maximum(1 - np.bincount(of, below), 1e-6)
        costs.append((gram, -np.log2(seen / (total + kinds)[of])))
        leaving.append((context, np.log2(left * (total + kinds) / kinds)))
    return costs, leaving


def train(labelled: DataFrame) -> ContextModel:
    """Context trees of every value of ``lang`` from (text, lang) rows; rows that lack either are ignored.

    About SAMPLE_CHARS characters of each language are used, so the model's size
    is bounded whatever the input.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.sum(F.length("text").cast("double")).alias("chars"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.ceil(F.lit(float(SAMPLE_CHARS) * (1 << 20)) / F.greatest("chars", F.lit(1.0)))
    drawn = labelled.join(sizes, "lang").where(share).select("text", "lang")
    seen = drawn.mapInArrow(_count, _COUNTS).groupBy("lang", "size", "gram").agg(F.sum("seen").alias("seen")).toPandas()
    languages = sorted(seen["lang"].unique())
    trees = []
    for lang in languages:
        own = seen[seen["lang"] == lang]
        counts = []
        for size in range(1, MAX_ORDER + 2):
            rows = own[own["size"] == size]
            gram = rows["gram"].to_numpy().view(np.uint64)
            order = np.argsort(gram)
            counts.append((gram[order], rows["seen"].to_numpy()[order]))
        trees.append(_tree(counts))
    model = ContextModel(languages, [], [], [], [])
    for order in range(MAX_ORDER + 1 if languages else 0):
        grams = np.unique(np.concatenate([costs[order][0] for costs, _ in trees]))
        contexts = np.unique(grams >> np.uint64(8))
        leaving = np.zeros((len(contexts) + 1, len(languages)), np.float32)
        for k, (_, left) in enumerate(trees):
            leaving[np.searchsorted(contexts, left[order][0]), k] = left[order][1]
        table = leaving[np.searchsorted(contexts, grams >> np.uint64(8))] + model.cost(grams & np.uint64((1 << 8 * order) - 1), order - 1)
        for k, (costs, _) in enumerate(trees):
            table[np.searchsorted(grams, costs[order][0]), k] = costs[order][1]
        model.grams.append(Lookup(grams))
        model.costs.append(np.concatenate([table, np.zeros((1, len(languages)), np.float32)]))
        model.contexts.append(Lookup(contexts))
        model.leaving.append(leaving)
    return model


def _score(model: ContextModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            texts = batch.column("text")
            for part in slices(texts):
                documents = part.last - part.first
                data, at, doc = _normalised(part.data, part.offsets)
                letters = np.bincount(doc, data[at] != 32, minlength=documents)
                plain = np.bincount(doc, (data[at] < 128) & (data[at] != 32), minlength=documents)
                for k in np.flatnonzero((letters > 0) & (plain == 0)):
                    letters[k] = any(map(str.isalpha, texts[part.first + int(k)].as_py()))
                bits = np.zeros((documents, len(model.languages)))
                if model.languages:
                    cost = model.cost(_grams(data, at, MAX_ORDER + 1), MAX_ORDER)
                    for k in range(len(model.languages)):
                        bits[:, k] = np.bincount(doc, cost[:, k], minlength=documents)
                    best = bits.argmin(1)
                    odds = 1 / (2.0 ** np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
                for k in range(documents):
                    known = bool(model.languages) and letters[k] > 0
                    names.append(model.languages[best[k]] if known else UNKNOWN)
                    scores.append(float(odds[k]) if known else 0.0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(documents: DataFrame, trained_on: Column) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; learns from the rows where ``trained_on`` holds.

    ``documents`` needs doc_id, text and lang; lang is read only to train. The
    score is the probability of the chosen language when all are equally likely
    beforehand. A null text, or one without letters, gives 'und' and 0, and so
    does every text if no labelled row exists. Ties go to the first language in
    order. Rows are kept one to one; an empty table gives an empty result.
    """
    model = train(documents.where(trained_on))
    return documents.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, lang_pred string, score double")
