"""Multiset fingerprints: equality, updates and likeness."""
import random

from pyspark.sql import functions as F

from linecraft.llm import fingerprints as fp
from tests.llm.rows import ODD_TEXTS


def marks(spark, texts):
    df = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "i int, text string, m string")
    return fp.add_fingerprints(df, {"text": "m"}).select("i", "m")


def test_order_does_not_matter_and_paragraphs_can_be_added_and_taken_away(spark):
    a, b, c = "First paragraph. It has two sentences.", "Second one!", "a third " * 60
    texts = [f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}", f"{a}\n{b}", c, f"{a}\n{a}\n{b}\n{c}"]
    m = {r.i: r.m for r in marks(spark, texts).collect()}
    assert m[0] == m[1] and len({tuple(x) for x in m.values()}) == 4
    df = spark.createDataFrame([(m[0], m[2], m[3])], "whole array<long>, part array<long>, rest array<long>")
    added, taken = df.select(fp.combine(F.col("part"), F.col("rest")), fp.combine(F.col("whole"), F.col("rest"), -1)).first()
    assert added == m[0] and taken == m[2]


def test_likeness_follows_the_share_of_passages_in_common(spark):
    rng = random.Random(5)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(8)) + "."
    pairs = []
    for n in (12, 60, 400, 3000):
        own = [line() for _ in range(n)]
        for kept in (0.0, 0.5, 0.9):
            k = int(n * kept)
            pairs.append((n, kept, "\n".join(own), "\n".join(own[:k] + [line() for _ in range(n - k)])))
    left, right = marks(spark, [p[2] for p in pairs]), marks(spark, [p[3] for p in pairs]).withColumnRenamed("m", "o")
    got = {r.i: r.x for r in left.join(right, "i").select("i", fp.likeness(F.col("m"), F.col("o")).alias("x")).collect()}
    for i, (n, kept, *_) in enumerate(pairs):
        assert abs(got[i] - kept) < 0.05 + 0.5 * (1 - kept), (n, kept, got[i])


def test_odd_texts(spark):
    rows = marks(spark, ODD_TEXTS + ODD_TEXTS)
    n, m = len(ODD_TEXTS), {r.i: r.m for r in rows.collect()}
    assert all(m[i] == m[i + n] for i in range(n)) and m[0] == m[1]
    assert len({tuple(x) for x in m.values()}) == n - 1
    shown = rows.select(fp.as_hex(F.col("m")).alias("x"), fp.likeness(F.col("m"), F.col("m")).alias("same")).collect()
    assert {len(r.x) for r in shown} == {8 * (fp.DENSE + fp.STRATA * fp.LANES)} and {r.same for r in shown} == {1.0}


def test_sums_of_whole_paragraphs_match_a_plain_version(spark):
    texts = ["A. B.\nC. D.", "A. D.\nC. B.", "C. D.\nA. B.", "A. B.\nD. C.", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    marks = [r.mark for r in fp.add_fingerprints(df, {"text": "mark"}).orderBy("doc_id").collect()]
    assert marks[0] == marks[2] and len({tuple(m) for m in marks}) == 4  # only the order of paragraphs plays no part
    assert marks[4] == marks[5]
    lines = sorted({p for t in texts for p in (t or "").split("\n")})
    hashes = spark.createDataFrame([(p,) for p in lines], "p string").selectExpr("p", "xxhash64(p) h", "xxhash64(xxhash64(p), 'second') g").collect()
    of = {r.p: [r.h % 2**64 >> 32, r.h % 2**32, r.g % 2**64 >> 32, r.g % 2**32] for r in hashes}
    for text, mark in zip(texts, marks):
        own = [of[p] for p in (text or "").split("\n")]
        assert mark[0] == len(own) and mark[2:6] == [sum(x) % 2**32 for x in zip(*own)]
