"""launchsieve: screening of newly launched market tokens on Spark.

The library lands a discovery feed of new trading pairs, deduplicates and
normalises it, admits observations through a fixed rule set, keeps a current
token table and a scored history, purges stale or illiquid tokens, computes
time-decayed scores and growth, assigns priority tiers, boosts names that share
trending words and stages the best candidates for review.

Every operator is a function of DataFrames that returns DataFrames; the jobs in
``launchsieve.plans`` and ``launchsieve.streaming`` compose them and persist
versioned tables.
"""

from launchsieve.config import Thresholds

__all__ = ["Thresholds"]
