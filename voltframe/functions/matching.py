"""Search and detection predicates."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A digit followed later on the same line by 'w' (power-like value, loose),
# or by 'mw', 'kw' or 'gw' (strict).  Applied to lower-cased text.
LOOSE_POWER = r"[0-9][^\n]*w"
STRICT_POWER = r"[0-9][^\n]*(mw|kw|gw)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_term(c: Column | str, term: str) -> Column:
    """True when the lower-cased text holds a match of the lower-cased term,
    read as an unanchored regular expression; false for null text."""
    return F.coalesce(F.lower(_col(c)).rlike(term.lower()), F.lit(False))


def any_matches_term(columns: list[Column | str], term: str) -> Column:
    """True when any of the columns matches the term (see ``matches_term``)."""
    return reduce(or_, [matches_term(c, term) for c in columns])


def loose_power_like(c: Column | str) -> Column:
    return F.coalesce(F.lower(_col(c)).rlike(LOOSE_POWER), F.lit(False))


def strict_power_like(c: Column | str) -> Column:
    return F.coalesce(F.lower(_col(c)).rlike(STRICT_POWER), F.lit(False))
