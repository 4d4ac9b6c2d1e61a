"""Spelling variants: words one edit apart, found through an index of variable-length grams.

Words are compared in bands of neighbouring lengths. A word is cut into grams, one
from each place, and a gram grows until few words hold it, so common beginnings such
as "inter" get long grams and rare ones short. A gram depends on its own letters only,
so one edit affects just the grams that cover its place. Of two grams without a common
letter one always survives: a word therefore looks up two lists only, the rarest such
pair, and each word found there is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.scratch import Scratch

#: Maximal runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, LONGEST = 3, 8  # grams, in characters
RARE = 32  # a gram that no more words hold than this does not grow
DICTIONARY = 1_000_000  # most grams that the dictionary of frequent grams may hold


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) of every run of letters in ``text``, A-Z lower-cased; null texts have none."""
    text = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _longest_gram(band: int) -> int:
    """Half a framed word of the band, so that its first and last gram never overlap."""
    return min(LONGEST, (band + 2) // 2)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that more than ``RARE`` words hold, with their counts.

    The limit rises with the vocabulary once that many grams would no longer be
    sure to stay under ``DICTIONARY``, so the result is small enough for every task.
    """
    framed = F.concat(F.lit("^"), "word", F.lit("$"))
    room = F.length("word") + 2
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.floor(room / 2).cast("int")))
    places = F.transform(
        lengths, lambda size: F.transform(F.sequence(F.lit(1), room - size + 1), lambda at: F.substring(framed, at, size))
    )
    total = words.agg(F.sum(room * LONGEST)).first()[0] or 0
    counts = words.select(F.explode(F.flatten(places)).alias("gram")).groupBy("gram").count()
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") > max(RARE, total // DICTIONARY)).toLocalIterator()}


def grams(word: str, longest: int, frequent: dict[str, int]) -> tuple[list[int], list[str]]:
    """Places and grams of a framed word: from each place the shortest gram that is rare or has ``longest`` characters."""
    places, found = [], []
    shortest, size = min(SHORTEST, longest), len(word)
    for at in range(size - shortest + 1):
        end, last = at + shortest, at + longest
        gram = word[at:end]
        while end < last and gram in frequent:
            end += 1
            gram = word[at:end]
        if end <= size:
            places.append(at)
            found.append(gram)
    return places, found


def rarest_apart(places: list[int], found: list[str], frequent: dict[str, int]) -> tuple[list[int], list[str]]:
    """The two grams without a common letter that the fewest words hold: no single edit affects both."""
    sizes = [frequent.get(gram, RARE) for gram in found]
    ends = sorted(range(len(found)), key=lambda g: places[g] + len(found[g]))
    best, pair, first, done = None, (), None, 0
    for g, at in enumerate(places):
        while done < len(ends) and places[ends[done]] + len(found[ends[done]]) <= at:
            if first is None or sizes[ends[done]] < sizes[first]:
                first = ends[done]
            done += 1
        if first is not None and (best is None or sizes[first] + sizes[g] < best):
            best, pair = sizes[first] + sizes[g], (first, g)
    return [places[g] for g in pair], [found[g] for g in pair]


def _parity(word: str) -> int:
    """One bit per letter (several may share one), set if it occurs an odd number of times; an edit flips two at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << (ord(letter) & 63)
    return bits - (1 << 64) if bits >> 63 else bits


def _lists(frequent: Broadcast, probing: bool):
    """Per word and band the grams whose lists it looks up (``probing``) or stands in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            words, taken, bands, ends, places, found = batch["word"].to_pylist(), [], [], [0], [], []
            for row, word in enumerate(words):
                framed, size = f"^{word}$", len(word)
                for band in (size,) if probing else (size, size - 1):
                    at, cut = grams(framed, _longest_gram(band), known)
                    if probing:
                        at, cut = rarest_apart(at, cut, known)
                    places += at
                    found += cut
                    taken.append(row)
                    bands.append(band)
                    ends.append(len(places))
            rows, ends = pa.array(taken, pa.int64()), pa.array(ends, pa.int32())
            letters = pa.array([_parity(word) for word in words], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["word"].take(rows),
                    batch["n"].take(rows),
                    letters.take(rows),
                    pa.array(bands, pa.int32()),
                    pa.ListArray.from_arrays(ends, pa.array(places, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(found, pa.string())),
                ],
                ["word", "n", "letters", "band", "places", "grams"],
            )

    return run


def _entries(words: DataFrame, frequent: Broadcast, probing: bool) -> DataFrame:
    """Rows (band, gram, place, word, n, letters), one per list and word.

    A place counts from the word's start, or below zero from its end: what follows
    an inserted letter moves on, yet keeps its distance to the end.
    """
    schema = "word string, n long, letters long, band int, places array<int>, grams array<string>"
    lists = words.select("word", "n").mapInArrow(_lists(frequent, probing), schema)
    each = lists.select("band", "word", "n", "letters", F.explode(F.arrays_zip("places", "grams")).alias("g"))
    place, size = F.col("g.places"), F.length("word")
    alike = size == F.col("band")
    both = F.array(place, place - size - 2)
    return each.select(
        "band", F.col("g.grams").alias("gram"), F.explode(both if probing else F.when(alike, F.array(place)).otherwise(both)).alias("place"), "word", "n", "letters"
    )


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, n_a, b, n_b) of words that one inserted, deleted or replaced character turns into each other, each once."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))
    probes = _entries(words, frequent, True).withColumnsRenamed({"word": "a", "n": "n_a", "letters": "letters_a"})
    index = _entries(words, frequent, False).withColumnsRenamed({"word": "b", "n": "n_b", "letters": "letters_b"})
    once = (F.length("b") > F.length("a")) | (F.col("b") > F.col("a"))
    alike = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2
    pairs = probes.hint("merge").join(index, ["band", "gram", "place"]).where(alike).where(once & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "n_a", "b", "n_b").distinct()


def _follow(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root) of words with a form: each step doubles how far a word has followed its forms."""
    roots, step = scratch.store(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        step += 1
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = scratch.store(moved, f"roots-{step}")


def spelling_variants(runs: DataFrame, shortest: int = 5, least: int = 3, ratio: float = 2) -> DataFrame:
    """Each word with the commoner word that it is probably a variant of.

    ``runs`` has one row per occurrence in column ``word``; nulls and other columns
    are ignored. Words are those of ``shortest`` characters or more that occur
    ``least`` times or more. Gives word, ``form`` (its most frequent near word, the
    smallest of equals, if that occurs ``ratio`` times as often; else null), ``root``
    (where following the forms ends), n, n_near (number of near words) and form_n.
    Without rows the result is empty.
    """
    scratch = Scratch(runs.sparkSession, "spelling")
    counts = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = scratch.store(counts.where((F.col("n") >= least) & (F.length("word") >= shortest)), "words")
    pairs = scratch.store(near_words(words), "pairs")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    best = F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("form")))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("b").alias("n_near"), best.alias("best"))
    strong = -F.col("best.n") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word",
        F.when(strong, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(strong, -F.col("best.n")).alias("form_n"),
    )
    found = scratch.store(found, "forms")
    roots = _follow(found.where("form is not null"), scratch)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
