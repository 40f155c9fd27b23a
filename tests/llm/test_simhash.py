"""Near duplicates by SimHash against all pairs."""
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from linecraft.llm import simhash
from linecraft.llm.components import components
from tests.llm.rows import ODD_TEXTS, documents


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).translate({i: 32 for i in (9, 10, 11, 12, 13)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, distance):
    """Smallest index reachable over links between values that differ in few bits."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(120)) for _ in range(20)]
    texts = [*ODD_TEXTS, *base, *base[:5], *(b + f" tail{i}" for i, b in enumerate(base * 3))]
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts, "fingerprint")).collect()}
    want = [brute_fingerprint(t or "") for t in texts]
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == want
    assert [rows[i].component_id for i in range(len(texts))] == brute_groups(want, 3)


@pytest.mark.parametrize("distance, crowded", [(1, 10_000), (3, 10_000), (5, 10_000), (1, 2), (3, 0), (3, 2), (5, 2)])
def test_links_find_every_near_pair(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)  # with 0 every anchor is divided
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40]:  # chains of near values, some just beyond the distance
        for _ in range(4):
            v ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, distance + 1))})
            values.append(v)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "v long"), distance)
    roots = {r.node: r.root for r in components(links).collect()}
    got, want = defaultdict(set), defaultdict(set)
    for v, g in zip(signed, brute_groups(values, distance)):
        got[roots.get(v, v)].add(v)
        want[g].add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_components_of_chain_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(5, 5), (None, 3), (300, 250)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 200)} | {300: 250, 250: 250}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = "the same words in the same order every time"
    docs = spark.createDataFrame([(5, text), (2, text), (2, text), (9, "something else entirely is written here"), (None, text)],
                                 "doc_id long, text string")
    kept = simhash.keep_one_per_group(docs)
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 2, 9]
    assert kept.columns == docs.columns


def test_a_crowded_anchor_is_divided(monkeypatch):
    low = np.random.default_rng(4).integers(0, 1 << 31, 3000)  # equal in the upper block, so all at home at one anchor
    anchor, _, home = simhash.anchor_copies(low, 3, np.array([1 << 40]))
    whole = simhash.anchor_copies(low, 3, np.zeros(0, np.int64))
    assert np.sum(whole[0] == 1 << 40) == len(low) and not np.any(anchor == 1 << 40)
    parts, sizes = np.unique(anchor[home], return_counts=True)
    assert sizes.max() < 20
