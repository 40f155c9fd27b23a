"""Leaked test items against a plain search of every item in every document."""
import random

from linecraft.llm import decontamination as dc
from tests.llm.rows import ODD_TEXTS, documents


def test_leaks_match_plain_containment(spark):
    rng = random.Random(4)
    words = ["the", "of", "and", *("".join(rng.choice("aeioutnrs") for _ in range(rng.randint(2, 8))) for _ in range(900))]
    prose = lambda n: " ".join(rng.choice(words[:3] if rng.random() < 0.4 else words) for _ in range(n))
    items = [f"{prose(rng.randint(8, 40))}. {prose(rng.randint(5, 12))}." for _ in range(60)] + [None, "", "..."]
    texts, want = [*ODD_TEXTS, None], set()
    for i in range(80):
        text = prose(rng.randint(30, 600))
        if i % 3 == 0:
            k = rng.randrange(60)
            text = f"{text} {items[k].upper() if i % 2 else items[k]} {prose(rng.randint(0, 300))}"
            want.add((len(texts), k))
        elif i % 3 == 1:
            text += " " + " ".join(items[i % 60].split()[:6])  # a short quotation is no leak
        texts.append(text)
    docs = documents(spark, texts, "share")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in dc.leaked_items(docs, tests).collect()} == want
    kept = dc.without_leaks(docs, tests)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert dc.leaked_items(docs, tests.limit(0)).count() == 0 and dc.without_leaks(docs, tests.limit(0)).count() == len(texts)


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 2)
    items = [f"what is the {w} of item {w}{w} in this list. it is {w}ish and {w}less today." for w in ("alpha", "beta", "gamma", "delta", "eps")]
    docs = documents(spark, ["nothing", *(f"before {t} after" for t in items)])
    found = dc.leaked_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i + 1, i) for i in range(5)}


def test_scores_do_not_depend_on_the_parts(spark, monkeypatch):
    items = [f"what is the {w} of item {w}{w} in this list. it is {w}ish and {w}less today." for w in ("alpha", "beta", "gamma", "delta", "eps")]
    docs = documents(spark, [f"before {t} after".replace("list", "row") for t in items])
    tests = spark.createDataFrame([*enumerate(items), (9, None)], "item_id int, text string")
    monkeypatch.setattr(dc, "OVERLAP", 0.3)
    shares = lambda: {(r.doc_id, r.item_id): round(r.share, 9) for r in dc.leaked_items(docs, tests).collect()}
    whole = shares()
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 2)
    assert len(whole) == 5 and shares() == whole


def test_items_without_a_marked_answer_are_compared_as_a_whole():
    question = "which of the seven rivers in the northern valley carries the most water after the long rains of early spring?"
    index = dc.TestItemIndex.build([(0, f"{question} The Orla."), (1, "a b c d e f g h"), (2, "other words stand here")])
    assert all(0 in index.search(f"{question}{end}") for end in (" The Orla.", "", " The Esk."))
    marked = dc.TestItemIndex.build([(0, f"{question}\nAnswer: The Orla."), (1, "a b c d e f g h"), (2, "other words stand here")])
    assert 0 in marked.search(f"{question} The Orla.") and 0 not in marked.search(question)


def test_question_and_answer():
    assert dc.question_and_answer("What?\nAnswer: four") == ("What?\n", " four")
    assert dc.question_and_answer("One. Two. Three.") == ("One. Two.", "Three.")
    assert dc.question_and_answer("Only one") == ("Only one", "Only one")
