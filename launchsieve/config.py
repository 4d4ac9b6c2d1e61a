"""Rule constants of the screening model, gathered in one frozen dataclass."""

from __future__ import annotations

from dataclasses import dataclass

# End of the observed span (2026-03-02 03:00 UTC); the default evaluation time.
DEFAULT_AS_OF = 1772420400

# Chain id of the home chain in the discovery request.
HOME_CHAIN_ID = 1399811149


@dataclass(frozen=True)
class Thresholds:
    """Every tunable number of the admission, retention, scoring and tier rules."""

    # admission
    min_burn_perc: float = 97.0
    home_dex: int = 6
    min_dex_quote: float = 60.0
    # retention (seconds and ratios)
    small_fdv: float = 10000.0
    small_age: int = 3600
    unseen_age: int = 300
    min_liquidity_ratio: float = 0.03
    max_age: int = 172800
    # scoring
    min_snapshots: int = 10
    fresh_seconds: int = 60
    decay_per_hour: float = 0.1
    # tiers
    score_high: float = 0.7
    score_mid: float = 0.5
    growth_high: float = 100.0
    cap_high: float = 20000.0
    cap_mid: float = 10000.0
    # shared words
    max_words: int = 5
    min_word_bytes: int = 3
    # feed
    batch_seconds: int = 5
    max_rows_per_document: int = 1000


DEFAULTS = Thresholds()

# Priority levels of the token lifecycle.
PRIORITY_UNCLASSIFIED = 0.0
PRIORITY_BOOSTED = 0.5
PRIORITY_STAGED = 5.0
STAGEABLE_PRIORITIES = (0.5, 1.0, 2.0)

# Stop words excluded from the shared-word count: the single words of at least
# three bytes from the model's stop list, in alphabetical order.
STOP_WORDS = tuple(
    """
    about above accordingly after again against all also although among and another any are because been
    before being below beside besides between beyond both but can comparatively concerning consequently
    conversely correspondingly could despite did does during each either except few finally for from
    further furthermore had has have hence here how however indeed inside instead into lest likewise may
    meanwhile might more moreover most must neither nevertheless nobody none nonetheless nor not nothing
    notwithstanding nowhere once onto other otherwise outside per shall should similarly since some
    subsequently such than that the there therefore these this those though through throughout thus
    towards underneath unless until upon via was were where whereas whether which while who whom whose
    why will with within without would yet
    """.split()
)
