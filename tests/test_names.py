import random

from pyspark.sql import functions as F

from linecraft.functions.names import lcs_python, name_key
from linecraft.operators import names


def brute(names_list, roster, key):
    out = {}
    keys = [(pid, key[n]) for pid, n in roster]
    for name in names_list:
        a = key[name]
        best = None
        for pid, b in keys:
            tot = len(a) + len(b)
            s = 0.0 if tot == 0 else 200.0 * lcs_python(a, b) / tot
            if best is None or s > best[1] or (s == best[1] and pid < best[0]):
                best = (pid, s)
        out[name] = (None, 0.0) if best is None else best
    return out


def test_blocked_matching_equals_brute_force(spark):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    roster = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) + " "
               + "".join(rng.choice(letters) for _ in range(rng.randint(4, 10)))) for i in range(1, 60)]
    variants = []
    for _, n in roster[:30]:
        k = rng.randint(0, 3)
        v = list(n)
        for _ in range(k):
            op = rng.choice("dis")
            p = rng.randrange(len(v))
            if op == "d" and len(v) > 1:
                del v[p]
            elif op == "i":
                v.insert(p, rng.choice(letters))
            else:
                v[p] = rng.choice(letters)
        variants.append("".join(v).upper() + rng.choice(["", " Jr.", " III"]))
    variants += ["zzzz", "", "Ølaf Ærø", "x" * 200]  # made-up junk and edge names
    props = spark.createDataFrame([(v,) for v in variants], "player_name string")
    roster_df = spark.createDataFrame(roster, "player_id bigint, full_name string")
    got = {r.player_name: (r.best_player_id, r.score) for r in names.match_names(props, roster_df).collect()}
    texts = spark.createDataFrame([(v,) for v in {*variants, *(n for _, n in roster)}], "n string")
    want = brute(variants, roster, {r.n: r.k for r in texts.select("n", name_key(F.col("n")).alias("k")).collect()})
    assert set(got) == set(want)
    for k, (pid, s) in want.items():
        assert got[k][0] == pid, k
        assert abs(got[k][1] - s) < 1e-9, k


def test_search_in_several_blocks_with_long_names(spark, monkeypatch):
    # made-up names, some longer than a machine word, with many ties
    monkeypatch.setattr(names, "NAMES_AT_ONCE", 20)
    monkeypatch.setattr(names, "PLAYERS_AT_ONCE", 15)
    rng = random.Random(5)
    text = lambda most: "".join(rng.choice("abc") for _ in range(rng.randint(1, most)))
    roster = [(i, text(rng.choice((6, 90)))) for i in range(80, 0, -1)]
    keys = sorted({text(rng.choice((6, 70, 200))) for _ in range(90)} | {roster[0][1], "zz"})
    lowest = spark.createDataFrame(roster, "player_id long, name_key string").groupBy("name_key").agg(F.min("player_id").alias("player_id"))
    got = {r.a: (r.best_player_id, r.score) for r in names.best_matches(spark.createDataFrame([(k,) for k in keys], "a string"), lowest).collect()}
    assert got == brute(keys, roster, {n: n for n in [*keys, *(n for _, n in roster)]})


def test_threshold_and_empty_roster(spark):
    props = spark.createDataFrame([("Anselm Torvik",), ("Nobody Atall",)], "player_name string")
    roster = spark.createDataFrame([(4711, "Anselm Thorvik"), (5, "Someone Else")], "player_id bigint, full_name string")
    new, review = names.resolve(props, roster, "mlb_player_id")
    assert [(r.odds_api_name, r.mlb_player_id) for r in new.collect()] == [("Anselm Torvik", 4711)]
    assert [r.player_name for r in review.collect()] == ["Nobody Atall"]
    assert new.unionByName(review, allowMissingColumns=True)._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2  # one search for both
    empty = roster.where(F.lit(False))
    r = names.match_names(props, empty).orderBy("player_name").collect()
    assert all(x.best_player_id is None and x.score == 0.0 and not x.accepted for x in r)


def test_mapping_drift_reports_lost_and_overtaken_players(spark):
    # made-up spellings and players
    roster = spark.createDataFrame([(1, "Anselm Thorvik"), (2, "Anselm Torvik"), (3, "Boris Quell"), (4, "BORIS Quell Jr.")],
                                   "player_id bigint, full_name string")
    mappings = spark.createDataFrame(
        [("Anselm Torvik", 1, 96.0, True), ("Boris Quell", 4, 99.0, False), ("Cyril Omand", 9, 97.0, False),
         ("Anselm Thorvik", 2, 100.0, False), ("Boris Quel", 1, None, False)],
        "odds_api_name string, nba_player_id bigint, confidence double, verified boolean")
    got = {r.odds_api_name: r for r in names.mapping_drift(mappings, roster).collect()}
    assert set(got) == {"Anselm Torvik", "Cyril Omand"}  # a tie for the best, certain and unrated mappings are no drift
    moved, lost = got["Anselm Torvik"], got["Cyril Omand"]
    assert (moved.best_player_id, moved.best_score, moved.accepted) == (2, 100.0, True) and 95 < moved.mapped_score < 100
    assert lost.mapped_score is None and not lost.accepted
