"""Phrase collocations against a plain count of every phrase."""
import re
from collections import Counter

import pytest

from linecraft.llm import phrases


def plain(rows, least, top, covered=80, longest=4):
    """rows of (text, lang) -> the expected (lang, rank, phrase, a, l, r, n, score)."""
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            found[lang, *words] = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
    covering = {}
    for key in found:
        words = key[1:]
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    part = (key[0], *words[i:j])
                    covering[part] = max(covering.get(part, 0), counts[key])
    out = []
    for lang in sizes:
        kept = sorted((-s, -counts[key], " ".join(key[1:]).encode(), l, r) for key, (s, _, l, r) in found.items()
                      if key[0] == lang and 100 * covering.get(key, 0) < covered * counts[key])
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(kept[:top])]
    return sorted(out)


ODD = [(None, "en"), ("", None), ("a a a a a a", "en"), ("A, b; c", None), (" \t ", "en"), ("É é x É é x é é", "fr"),
       ("new york city. new york city! New York\nNew York state", "en"), ("\x00 \x00 b", "en"), ("one two three four five " * 300, None)]


@pytest.fixture(params=[8_000_000, 50])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", request.param)


@pytest.mark.parametrize("least,top", [(1, 2000), (2, 5)])
def test_odd_texts_match_a_plain_count(spark, block_bytes, least, top):
    docs = spark.createDataFrame([(t, g, "x") for t, g in ODD * 2], "text string, lang string, words string").repartition(3)
    got = phrases.collocations(docs, least=least, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain(ODD * 2, least, top)


def test_stored_documents_match_a_plain_count(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    want = plain([(r.text, r.lang) for r in docs.collect()], 5, 100)
    assert want and sorted(tuple(r) for r in phrases.collocations(docs, least=5, top=100).collect()) == want


def test_nothing_to_mine(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("a b", "en")], "text string, lang string")).count() == 0


def test_scores_of_very_large_counts(spark):
    a = 6 * 10**18 // 4
    rows = [("en", ["x"], a + 1), ("en", ["y"], a + 2), ("en", ["x", "y"], a)]
    cut = phrases.cut_counts(spark.createDataFrame(rows, "grp string, words array<string>, f long"), a).first()
    assert (cut.l, cut.r, cut.a) == (a + 1, a + 2, a)
