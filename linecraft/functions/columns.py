"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"


def implied_probability(price: Column) -> Column:
    """Probability implied by American odds, bookmaker margin left in.

    ``100 / (p + 100)`` for a positive price, ``|p| / (|p| + 100)`` otherwise.
    Strings are coerced; a null or non-numeric price gives null.
    """
    p = price.try_cast("double")
    return (F.when(p > 0, F.lit(100.0) / (p + F.lit(100.0)))
            .when(p.isNotNull(), F.abs(p) / (F.abs(p) + F.lit(100.0))))


def new_york_date(ts: Column) -> Column:
    """The US Eastern calendar day of a UTC timestamp."""
    return F.to_date(F.from_utc_timestamp(ts, NEW_YORK))


def map_lookup(mapping: dict, key: Column) -> Column:
    """Look a column up in a literal mapping; unknown keys give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def stat_for_prop(prop_type: Column, stat_columns: dict) -> Column:
    """The value of the stat column that grades a prop, by prop market name."""
    expr = None
    for prop, stat in stat_columns.items():
        expr = (F.when(prop_type == prop, F.col(stat)) if expr is None
                else expr.when(prop_type == prop, F.col(stat)))
    return expr


def is_home(matchup: Column) -> Column:
    """True for ``ABC vs. DEF`` (home), false for ``ABC @ DEF``, else null."""
    return (F.when(matchup.contains(" vs. "), F.lit(True))
            .when(matchup.contains(" @ "), F.lit(False)))


def matchup_home_away(matchup: Column) -> tuple[Column, Column]:
    """Home and away abbreviations parsed from a team-log matchup.

    ``A vs. B`` has A at home, ``A @ B`` has B at home. Parts are trimmed;
    other forms give nulls.
    """
    vs = F.split(matchup, r" vs\. ", 2)
    at = F.split(matchup, " @ ", 2)
    has_vs = matchup.contains(" vs. ")
    has_at = matchup.contains(" @ ")
    home = (F.when(has_vs, F.trim(vs.getItem(0)))
            .when(has_at, F.trim(F.try_element_at(at, F.lit(2)))))
    away = (F.when(has_vs, F.trim(F.try_element_at(vs, F.lit(2))))
            .when(has_at, F.trim(at.getItem(0))))
    return home, away
