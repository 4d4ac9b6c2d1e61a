"""Shared trending words in token names and the priority boost they give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve.functions import sql as _sql
from launchsieve.config import DEFAULTS, PRIORITY_BOOSTED, STOP_WORDS, Thresholds

TOP_TIERS = (1.0, 2.0)
# Longest prefix of a shared word used as the equi-join key of the substring match.
KEY_CHARS = 3


def name_words(
    df: DataFrame, t: Thresholds = DEFAULTS, name: str = "name", key: str = "id", by: tuple[str, ...] = ()
) -> DataFrame:
    """The first ``max_words`` words of each name: split on single spaces, lower-cased.

    Doubled, leading or trailing spaces give empty words that use up a
    position; punctuation stays. Null names give no rows.
    """
    words = F.slice(F.split(F.col(name), " ", -1), 1, t.max_words)
    return df.select(*by, key, F.posexplode(words).alias("_pos", "_word")).select(
        *by,
        key,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.lower(F.col("_word")).alias("word"),
        F.octet_length(F.lower(F.col("_word"))).cast("int").alias("nbytes"),
    )


def countable_words(words: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Words of at least ``min_word_bytes`` UTF-8 bytes that are not stop words."""
    return words.filter((F.col("nbytes") >= t.min_word_bytes) & ~F.col("word").isin(list(STOP_WORDS)))


def _top_tier(df: DataFrame) -> DataFrame:
    return df.filter(F.col("priority_level").isin(list(TOP_TIERS)))


def word_frequency(tokens_df: DataFrame, t: Thresholds = DEFAULTS, by: tuple[str, ...] = ()) -> DataFrame:
    """Words occurring more than once across the names of tier 1 and 2 tokens.

    Occurrences are counted, so a word twice in one name is shared. With ``by``,
    each group of tokens with equal values there shares words of its own.
    """
    words = countable_words(name_words(_top_tier(tokens_df), t, by=by), t)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def _grams(text: Column, size: int) -> Column:
    """All distinct substrings of ``size`` characters of a string."""
    last = F.length(text) - F.lit(size) + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(text, i, size))


def match_common_words(tokens_df: DataFrame, t: Thresholds = DEFAULTS, by: tuple[str, ...] = ()) -> DataFrame:
    """Tier 1 and 2 tokens whose lower-cased name contains a shared word anywhere.

    A substring match of every name against every word would be a nested
    loop. Instead each word is keyed by its first three characters (or the
    whole word when shorter) and each name by all its substrings of one to
    three characters, so the match is an equi-join on that key, confirmed
    with a literal ``contains``. No side needs to fit in memory. ``by`` as in
    ``word_frequency``.
    """
    shared = word_frequency(tokens_df, t, by).select(
        *by, "word", F.substring(F.col("word"), 1, KEY_CHARS).alias("_key")
    )
    names = _top_tier(tokens_df).select(*by, "id", "priority_level", F.lower(F.col("name")).alias("_lname")).filter(
        F.col("_lname").isNotNull()
    )
    grams = F.array_distinct(F.concat(*[_grams(F.col("_lname"), k) for k in range(1, KEY_CHARS + 1)]))
    keyed = names.select(*by, "id", "priority_level", "_lname", F.explode(grams).alias("_key"))
    hits = keyed.join(shared, [*by, "_key"]).filter(F.col("_lname").contains(F.col("word")))
    return hits.groupBy(*by, "id").agg(
        F.first("priority_level").alias("priority_level"),
        F.sort_array(F.collect_set("word")).alias("words"),
    )


def boost_common_words(
    tokens_df: DataFrame, as_of: int | Column, t: Thresholds = DEFAULTS, by: tuple[str, ...] = ()
) -> DataFrame:
    """Raise matching tier 1 and 2 tokens to priority 0.5 and stamp them; ``by`` as in ``word_frequency``."""
    matched = match_common_words(tokens_df, t, by).select(*by, "id", F.lit(True).alias("_boost"))
    joined = tokens_df.join(matched, [*by, "id"], "left")
    hit = F.coalesce(F.col("_boost"), F.lit(False))
    cols = []
    for c in tokens_df.columns:
        if c == "priority_level":
            cols.append(F.when(hit, F.lit(PRIORITY_BOOSTED)).otherwise(F.col(c)).alias(c))
        elif c == "internal_update_timestamp":
            cols.append(F.when(hit, F.lit(as_of)).otherwise(F.col(c)).cast("long").alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def word_counts(obs: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Occurrences of every countable name word over all observations (one per seq)."""
    words = countable_words(name_words(obs.dropDuplicates(["seq"]), t, key="seq"), t)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# SQL stating the result: the words of every name, and the words shared by tier 1 and 2 names.
NAME_WORDS_SQL = _sql.NAME_WORDS_OF_SQL.format(source="token_state")

SHARED_WORDS_SQL = f"""
SELECT word, count(*) AS n
FROM ({_sql.NAME_WORDS_OF_SQL.format(source="(SELECT * FROM token_state WHERE priority_level IN (1, 2))")})
WHERE nbytes >= 3 AND word NOT IN ({_sql.STOP_WORDS_SQL})
GROUP BY word HAVING count(*) > 1
"""

MATCHED_TOKENS_SQL = f"""
WITH shared AS ({SHARED_WORDS_SQL}),
top AS (SELECT id, priority_level, lower(name) AS lname FROM token_state WHERE priority_level IN (1, 2) AND name IS NOT NULL)
SELECT id, any_value(priority_level) AS priority_level, list_sort(list_distinct(list(word))) AS words
FROM top JOIN shared ON contains(top.lname, shared.word)
GROUP BY id
"""

BOOSTED_TOKENS_SQL = f"""
WITH m AS ({MATCHED_TOKENS_SQL})
SELECT t.* REPLACE (
  CASE WHEN m.id IS NOT NULL THEN 5e-1 ELSE t.priority_level END AS priority_level,
  CASE WHEN m.id IS NOT NULL THEN {_sql.AS_OF} ELSE t.internal_update_timestamp END AS internal_update_timestamp)
FROM token_state t LEFT JOIN m ON m.id = t.id
"""

