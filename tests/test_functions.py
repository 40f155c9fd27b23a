import pytest
from pyspark.sql import functions as F

from linecraft.functions.columns import implied_probability, is_home, matchup_home_away, new_york_date
from linecraft.functions.names import lcs_python, name_key, similarity


def test_name_key(spark):
    want = {"Zoé Brûlant": "zoe brulant", "Pål Fjørd": "pal fjrd", "\tLEV  Okun ": "lev  okun", "Ty Marlow Sr.": "ty marlow",
            "Ty Marlow sr": "ty marlow", "Ray Vance II": "ray vance", "Ray Vance IV  ": "ray vance", "Ed Jr. III": "ed jr.",
            "Iv": "iv", "Livii": "livii", "": "", "東京": "", None: None}
    df = spark.createDataFrame([(n,) for n in want], "name string")
    assert {r.name: r.key for r in df.select("name", name_key(F.col("name")).alias("key")).collect()} == want


def test_implied_probability(spark):
    df = spark.createDataFrame([(-110.0,), (200.0,), (100.0,), (None,)], "price double")
    got = [r[0] for r in df.select(implied_probability(F.col("price"))).collect()]
    assert got[0] == pytest.approx(110 / 210) and got[1] == pytest.approx(1 / 3) and got[2] == 0.5 and got[3] is None
    s = spark.createDataFrame([("-110",)], "price string").select(implied_probability(F.col("price"))).first()[0]
    assert s == pytest.approx(110 / 210)


def test_home_and_away_side_of_a_matchup(spark):
    # made-up abbreviations
    cases = {"QRX vs. TUV": ("QRX", "TUV", True), "QRX @ ZED": ("ZED", "QRX", False), " QRX  @ ZED ": ("ZED", "QRX", False),
             "QRX-ZED": (None, None, None), "QRXvs.TUV": (None, None, None), "": (None, None, None), None: (None, None, None)}
    home, away = matchup_home_away(F.col("m"))
    got = spark.createDataFrame([(m,) for m in cases], "m string").select("m", home.alias("h"), away.alias("a"), is_home(F.col("m")).alias("i"))
    assert {r.m: (r.h, r.a, r.i) for r in got.collect()} == cases


def test_new_york_date_boundary(spark):
    df = spark.createDataFrame([("2024-01-15 00:00:00",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert str(df.select(new_york_date(F.col("t"))).first()[0]) == "2024-01-14"


def test_similarity_matches_python(spark):
    pairs = [("ty marlowe wick", "ty marlow wick"), ("rayna vance", "rayna vanke"), ("", ""), ("abc", ""),
             ("a" * 20, "a" * 19 + "b"), ("kakahalka", "kakahalpa")]
    df = spark.createDataFrame(pairs, "a string, b string").select("a", "b", similarity("a", "b").alias("s"))
    for r in df.collect():
        tot = len(r.a) + len(r.b)
        want = 0.0 if tot == 0 else 200.0 * lcs_python(r.a, r.b) / tot
        assert r.s == pytest.approx(want)
    got = {(r.a, r.b): r.s for r in df.collect()}
    assert got[("ty marlowe wick", "ty marlow wick")] == pytest.approx(2800 / 29)
    assert got[("rayna vance", "rayna vanke")] == pytest.approx(2000 / 22)
    assert got[("a" * 20, "a" * 19 + "b")] == pytest.approx(95.0)


def test_bit_parallel_lcs_matches_dynamic_program(spark):
    import random
    from linecraft.functions.names import char_masks, lcs_bit_parallel
    rng = random.Random(3)
    pairs = [("".join(rng.choice("abcde ") for _ in range(rng.randint(1, 80))),
              "".join(rng.choice("abcde ") for _ in range(rng.randint(1, 62)))) for _ in range(300)]
    df = spark.createDataFrame(pairs, "a string, b string").withColumn("m", char_masks("b"))
    got = df.select("a", "b", lcs_bit_parallel("a", "b", "m").alias("l")).collect()
    assert all(r.l == lcs_python(r.a, r.b) for r in got)
