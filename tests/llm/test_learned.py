"""Quality and toxicity classifiers: accuracy on documents that training did not see. All texts are made up."""
import os
import random

import numpy as np

from linecraft.llm import personal_data, quality, queries, simhash, toxicity
from tests.llm.rows import ODD_TEXTS, documents


def made_up(n, seed):
    rng = random.Random(seed)
    stems = ["river", "stone", "walk", "morning", "letter", "window", "answer", "paper", "garden", "silver"]
    rows = []
    for i in range(n):
        words = [rng.choice(stems) + rng.choice(["", "s", "ing", "ed"]) for _ in range(rng.randint(20, 80))]
        good, rude = int(rng.random() < 0.7), int(rng.random() < 0.3)
        if not good:
            words = [w.upper() + "!!" for w in words]
        if rude:
            words[rng.randrange(len(words))] = "grobnak" + rng.choice(["s", "ish", "ly"])  # an invented insult
        rows.append((i, " ".join(words), good, rude))
    return rows


def test_quality_on_unseen_documents(spark):
    train = spark.createDataFrame(made_up(300, 1), "doc_id long, text string, quality int, toxic int")
    model = quality.fit_quality(train.select("doc_id", "text"), train.select("doc_id", "quality"))
    unseen = made_up(200, 2)
    docs = spark.createDataFrame([r[:2] + ("x",) for r in unseen], "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(good) for i, _, good, _ in unseen) >= 195
    kept = quality.keep_good(docs, model, 0.5)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}


def test_quality_of_odd_texts_and_one_class(spark):
    model = quality.train([(*quality.bag("good text"), 1)] * 3)
    rows = quality.score_quality(documents(spark, ODD_TEXTS), model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 < r.score < 1 for r in rows)
    assert quality.train([]).score("") == 0.5


def test_long_texts_are_scored_whole(monkeypatch):
    model = quality.train([(*quality.bag(t), y) for _, t, y, _ in made_up(100, 3)])
    text = " ".join(t for _, t, *_ in made_up(30, 4))
    whole = model.score(text)
    monkeypatch.setattr(quality, "SEGMENT_CHARS", 500)
    assert abs(model.score(text) - whole) < 0.01


def test_toxicity_chain_on_unseen_documents(spark):
    train = spark.createDataFrame(made_up(600, 5), "doc_id long, text string, quality int, toxic int")
    labels = train.selectExpr("doc_id", "1 - quality as shouting", "toxic")
    models = toxicity.fit_toxicity(train.select("doc_id", "text"), labels, ["shouting", "toxic"])
    assert [len(m.chained) for m in models] == [0, 1]
    unseen = made_up(200, 6)
    docs = spark.createDataFrame([r[:2] for r in unseen], "doc_id long, text string")
    scored = {r.doc_id: r.p_toxic for r in toxicity.score_toxicity(docs, models, ["shouting", "toxic"]).collect()}
    assert sum((scored[i] >= 0.5) == bool(rude) for i, _, _, rude in unseen) >= 195
    assert toxicity.score_toxicity(documents(spark, ODD_TEXTS), models, ["shouting", "toxic"]).count() == len(ODD_TEXTS)


def test_toxic_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    found = {r.doc_id for r in queries.toxic_documents(spark, d).collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{d}/labels.parquet").collect()}
    assert sum(i in found for i, t in labels.items() if t) > 0.8 * sum(labels.values())
    assert sum(i in found for i, t in labels.items() if not t) < 0.02 * len(labels)


def test_chain_scores_match_a_plain_loop(spark):
    models = [toxicity.LinearModel(-1.0, [], {h: 0.5 for h in toxicity.word_hashes("grim")}),
              toxicity.LinearModel(0.25, [2.0], {h: -1.0 for h in toxicity.word_hashes("kind")})]
    texts = ["grim words", "kind words", "a grim and kind text", "", None]
    got = toxicity.score_toxicity(documents(spark, texts, "toxic"), models, ["a", "b"]).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        words = toxicity.word_hashes(text or "")
        first = 1 / (1 + np.exp(1.0 - sum(models[0].words.get(h, 0) for h in words)))
        second = 1 / (1 + np.exp(-(0.25 + 2 * first + sum(models[1].words.get(h, 0) for h in words))))
        assert abs(row.p_a - first) < 1e-12 and abs(row.p_b - second) < 1e-12


def test_columns_named_like_inner_ones_and_empty_tables(spark):
    rows = [(i, text, good, rude, "x", "y") for i, text, good, rude in made_up(60, 8)]
    docs = spark.createDataFrame([(r[0], r[1], "a", "b", "c", "d", "e") for r in rows],
                                 "doc_id long, text string, _id string, toxic string, quality string, _kept string, _doc string")
    labels = spark.createDataFrame([r[:1] + r[2:4] for r in rows], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    assert len(toxicity.fit_toxicity(docs, labels, ["quality", "toxic"])) == 2
    for stage in (lambda d: quality.keep_good(d, model), simhash.keep_one_per_group, personal_data.sanitise):
        assert stage(docs).columns == docs.columns and 0 < stage(docs).count() <= 60
        assert stage(docs.limit(0)).count() == 0
    nothing = docs.limit(0)
    assert quality.fit_quality(nothing, labels).score("any text") == 0.5
    assert toxicity.fit_toxicity(nothing, labels, ["toxic"])[0].words == {}
