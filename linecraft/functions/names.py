"""Name normal forms and the longest-common-subsequence similarity.

The normal form folds accents (Unicode NFKD, then every non-ASCII character
is deleted, so letters without a decomposition such as 'ø' disappear),
lower-cases, trims and strips one generational suffix. Unicode decomposition
has no Spark built-in, so it is a vectorised pandas UDF; callers apply it to
distinct names only.

The similarity of two normal forms is ``200 * LCS / (len a + len b)`` (0 when
both are empty). For given pairs it is computed natively with nested
higher-order functions over one dynamic-programming row; to find the most
similar of many names, whole arrays of names are compared at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One generational suffix at the end of a folded, lower-case name: junior, senior, second to fourth.
SUFFIX = r" (jr\.?|sr\.?|ii|iii|iv)$"
EDGE_SPACE = r"^\s+|\s+$"


def ascii_fold(names: Column) -> Column:
    """Accents dropped by Unicode decomposition, then every character that is left beyond ASCII.

    The function shipped to the workers stands on its own, so they need not have this package.
    """
    def fold(column: pd.Series) -> pd.Series:
        return column.str.normalize("NFKD").str.replace(r"[^\x00-\x7f]", "", regex=True)

    return F.pandas_udf(fold, T.StringType())(names)


def name_key(names: Column) -> Column:
    """The match key of a name: folded, lower case, trimmed, without its generational suffix."""
    plain = F.regexp_replace(F.lower(ascii_fold(names)), EDGE_SPACE, "")
    return F.regexp_replace(F.regexp_replace(plain, SUFFIX, ""), EDGE_SPACE, "")


def lcs_length(a: str, b: str) -> Column:
    """Length of the longest common subsequence of two string columns (by name)."""
    return F.expr(f"""
      IF(length({a}) = 0 OR length({b}) = 0, 0,
        aggregate(
          sequence(1, length({a})),
          array_repeat(0, length({b}) + 1),
          (prev, i) -> aggregate(
            sequence(1, length({b})),
            array(0),
            (cur, j) -> concat(cur, array(
              IF(substring({a}, i, 1) = substring({b}, j, 1), prev[j - 1] + 1, greatest(prev[j], cur[j - 1]))))),
          r -> r[length({b})]))
    """)


# Longest key handled by the one-word bit-parallel LCS (the sum of two 62-bit values fits in a bigint).
BIT_PARALLEL_MAX = 62


def char_masks(b: str) -> Column:
    """Map from each character of ``b`` to the bitmask of its positions (for bit-parallel LCS)."""
    return F.expr(f"""
      map_from_arrays(
        array_distinct(split({b}, '')),
        transform(array_distinct(split({b}, '')),
          c -> aggregate(sequence(0, length({b}) - 1), CAST(0 AS BIGINT),
                 (m, j) -> IF(substring({b}, j + 1, 1) = c, m | shiftleft(CAST(1 AS BIGINT), j), m))))
    """)


def lcs_bit_parallel(a: str, b: str, masks: str) -> Column:
    """LCS length with one machine word per row of the dynamic program.

    For each character of ``a``: ``U = V & M[c]; V = (V + U) | (V - U)``,
    starting from all ones over ``len(b)`` bits; the LCS length is the number
    of zero bits left (Hyyro, 2004). ``masks`` is ``char_masks(b)``; ``b``
    must be at most 62 characters long.
    """
    return F.expr(f"""
      length({b}) - bit_count(
        aggregate(split({a}, ''), shiftleft(CAST(1 AS BIGINT), length({b})) - 1,
          (v, c) -> (((v + (v & coalesce({masks}[c], CAST(0 AS BIGINT))))
                      | (v - (v & coalesce({masks}[c], CAST(0 AS BIGINT)))))
                     & (shiftleft(CAST(1 AS BIGINT), length({b})) - 1))))
    """)


def similarity(a: str, b: str, masks: str | None = None) -> Column:
    """``200 * LCS / (len a + len b)``; 0 when both are empty.

    With ``masks`` (``char_masks`` of ``b``), keys of ``b`` up to 62
    characters use the bit-parallel LCS; longer keys fall back to the
    dynamic program.
    """
    total = F.length(F.col(a)) + F.length(F.col(b))
    lcs = lcs_length(a, b)
    if masks is not None:
        lcs = F.when((F.length(F.col(b)) <= BIT_PARALLEL_MAX) & (F.length(F.col(a)) > 0) & (F.length(F.col(b)) > 0),
                     lcs_bit_parallel(a, b, masks)).otherwise(lcs)
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(200.0) * lcs / total)


def common_lengths(keys: list[str], names: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """The place of each name and the length of its longest common subsequence with every key.

    ``lcs_bit_parallel`` for all keys at once, in as many 64-bit words as the longest key needs. Names are taken in alphabetical
    order, so that one continues from the state after the beginning it shares with the name before. Texts must be ASCII.
    """
    words = max(1, -(-max(map(len, keys)) // 64))
    sizes = np.array([len(k) for k in keys])
    text = np.frombuffer("".join(keys).encode("ascii"), np.uint8)
    at = np.arange(len(text)) - np.repeat(sizes.cumsum() - sizes, sizes)
    masks = np.zeros((128, words, len(keys)), np.uint64)
    np.bitwise_or.at(masks, (text, at // 64, np.repeat(np.arange(len(keys)), sizes)), np.uint64(1) << (at % 64).astype(np.uint64))
    states, before = [np.full((words, len(keys)), ~np.uint64(0))], ""
    for place in sorted(range(len(names)), key=names.__getitem__):
        shared = next((i for i, (x, y) in enumerate(zip(names[place], before)) if x != y), min(len(names[place]), len(before)))
        del states[shared + 1:]
        for c in names[place][shared:].encode("ascii"):
            old = states[-1]
            met = old & masks[c]
            new = old + met
            if words > 1:  # sums carry over from word to word
                carry = new[0] < met[0]
                for w in range(1, words):
                    total = new[w] + carry
                    carry = (new[w] < met[w]) | (total < new[w])
                    new[w] = total
            states.append(new | (old ^ met))
        before = names[place]
        yield place, 64 * words - np.bitwise_count(states[-1]).sum(0, dtype=np.int64)


def most_similar(keys: list[str], names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every key the place of the most similar name, the first of equals, and the similarity."""
    # among names of one length the longest common subsequence wins; the place is kept in the lower half of the same number
    best = {}
    for place, common in common_lengths(keys, names):
        ranked = (common << 32) - place
        held = best.setdefault(len(names[place]), ranked)
        np.maximum(held, ranked, out=held)
    sizes = np.array([len(k) for k in keys])
    places, scores = np.full(len(keys), len(names)), np.full(len(keys), -1.0)
    for size, ranked in best.items():
        common = -(-ranked >> 32)
        place, score = (common << 32) - ranked, 200.0 * common / np.maximum(sizes + size, 1)
        better = (score > scores) | ((score == scores) & (place < places))
        places, scores = np.where(better, place, places), np.where(better, score, scores)
    return places, scores


def lcs_python(a: str, b: str) -> int:
    """Plain dynamic program, used to check the Spark expressions."""
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]
