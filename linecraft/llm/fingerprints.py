"""Order-independent document fingerprints that can be updated paragraph by paragraph.

A document is the multiset of its paragraphs (lines). Every paragraph is hashed to a wide vector, and the fingerprint is
the sum of the vectors modulo 2^32 per lane. Hence equal multisets have equal fingerprints in any order, and adding or
deleting paragraphs is adding or subtracting their fingerprint (``combine``).

The vector has dense lanes, to which every paragraph adds its own hash and which decide equality, and sparse lanes for its
passages (sentences), of which a passage touches one. Sparse lanes come in strata: three quarters of all passages fall into the first, three quarters of the rest into the next, and so
on. Lanes that differ between two documents therefore tell how many passages they do not share, for short documents
(first stratum) and long ones (later strata) alike; ``likeness`` is the share of passages in common.

All of it is built-in column functions: no row leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS = 1 << 32
STRATA, LANES = 5, 16
#: Lane 0 counts paragraphs, lane 1 passages, lanes 2 to 5 sum two 64-bit hashes of each paragraph in halves.
DENSE = 6
#: A passage ends with its sentence or line, or after 100 characters without one.
PASSAGE = r"[^\n.!?]{1,100}[.!?]*|[.!?]+"


def passage_hashes(text: Column) -> Column:
    """Array of a 64-bit hash for every passage of a text; null is an empty text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0)), lambda p: F.xxhash64(p))


def paragraph_hashes(text: Column) -> Column:
    """Array of a 64-bit hash for every paragraph of a text; null is an empty text, which has one empty paragraph."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.xxhash64(p))


def _sum(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, h: total + of(h)) % MODULUS


def _high(h: Column) -> Column:
    return F.shiftrightunsigned(h, 32)


def _in_stratum(s: int):
    """Whether a hash falls into stratum s, by its lowest bits."""
    low, high = (4 ** (STRATA - 2 - s) if s < STRATA - 1 else 0), 4 ** (STRATA - 1 - s)
    place = lambda h: h.bitwiseAND(4 ** (STRATA - 1) - 1)
    return lambda h: (place(h) >= low) & (place(h) < high)


def _in_lane(lane: int):
    """What a hash adds to a sparse lane: its high half if the next bits name that lane, else nothing."""
    return lambda h: F.when(F.shiftright(h, 8).bitwiseAND(LANES - 1) == lane, _high(h)).otherwise(F.lit(0).cast("long"))


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with the fingerprint (array of long) of each text column of ``columns`` under the name given to it.

    Null is an empty text. Rows are neither moved nor merged, so repeated rows stay; a column that has one of the new
    names is replaced. Hashes and strata are columns of their own on the way: each is computed once for all its lanes.
    """
    again = lambda h: F.xxhash64(h, F.lit("second"))
    kept = [c for c in df.columns if c not in columns.values() or c in columns]
    hashed = df.select(*kept, *(passage_hashes(F.col(t)).alias(f"_hashes_{n}") for t, n in columns.items()),
                       *(paragraph_hashes(F.col(t)).alias(f"_paragraphs_{n}") for t, n in columns.items()))
    split = hashed.select("*", *(F.filter(f"_hashes_{n}", _in_stratum(s)).alias(f"_stratum_{s}_{n}")
                                 for n in columns.values() for s in range(STRATA)))

    def fingerprint(name: str) -> Column:
        whole = F.col(f"_paragraphs_{name}")
        dense = [F.size(whole).cast("long"), F.size(f"_hashes_{name}").cast("long"),
                 _sum(whole, _high), _sum(whole, lambda h: h.bitwiseAND(MODULUS - 1)),
                 _sum(whole, lambda h: _high(again(h))), _sum(whole, lambda h: again(h).bitwiseAND(MODULUS - 1))]
        sparse = [_sum(F.col(f"_stratum_{s}_{name}"), _in_lane(lane)) for s in range(STRATA) for lane in range(LANES)]
        return F.array(*dense, *sparse)

    return split.select(*(c for c in kept if c not in columns.values()), *(fingerprint(n).alias(n) for n in columns.values()))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of both (sign 1), or of ``left`` without those of ``right`` (sign -1)."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + sign * b, F.lit(MODULUS)))


def as_hex(fingerprint_: Column) -> Column:
    """Eight hex digits per lane."""
    return F.array_join(F.transform(fingerprint_, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of passages in common, 0 to 1; exactly 1 for equal fingerprints.

    The standard error is about a quarter of the share not in common.
    """
    changed = F.zip_with(F.slice(left, DENSE + 1, STRATA * LANES), F.slice(right, DENSE + 1, STRATA * LANES), lambda a, b: a != b)

    def stratum(s: int) -> Column:
        # n changed lanes of LANES come from about -LANES ln(1 - n / LANES) passages; all changed counts as half a lane left
        lanes = F.size(F.filter(F.slice(changed, s * LANES + 1, LANES), lambda c: c))
        return F.struct(lanes.alias("lanes"), (-LANES * F.log(1 - F.least(lanes, F.lit(LANES - 0.5)) / LANES)).alias("passages"),
                        F.lit(4.0 ** s).alias("scale"))

    def widen(found: Column, s: Column) -> Column:
        rest = found["rest"] + s["passages"]
        usable = (s["lanes"] < LANES - 2) | (s["scale"] == 4.0 ** (STRATA - 1))
        return F.struct(rest.alias("rest"), F.when(usable, rest * s["scale"]).otherwise(found["estimate"]).alias("estimate"))

    # the first stratum that is not saturated, with all after it, scaled up to the whole
    differing = F.aggregate(F.array(*map(stratum, reversed(range(STRATA)))),
                            F.struct(F.lit(0.0).alias("rest"), F.lit(0.0).alias("estimate")), widen, lambda f: f["estimate"])
    share = 1 - F.greatest(differing, F.lit(1.0)) / F.greatest(left[1] + right[1], F.lit(2))
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), share))
