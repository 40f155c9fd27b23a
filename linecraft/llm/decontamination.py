"""Training documents that contain test items of a benchmark.

The test items are the small side: they form an inverted index with BM25 weights, and every passage of every training
document is a query against it. Weights are divided by the item's score against itself, so that a score is the share of
the item that a passage covers and one threshold serves items of any length. All items above it are retrieved, with the
bounds of block-max WAND in front of any scoring:

1. an item's lightest words, up to a weight just below the threshold, cannot reach it without one of the others, its
   pivots; a passage that has no word that is a pivot of any item ends here, and so do all but a few;
2. the sum of the largest weights that a passage's words have in any item of a block; blocks below the threshold are
   skipped;
3. the scores of the items in the blocks that are left.

A retrieved item counts as leaked only if the passage also repeats at least 80 % of its five-word shingles: of its
question and of its answer where the item marks the answer, of both together otherwise.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.columns import field, keep_rows, text_chunks
from linecraft.session import ensure_checkpoint_dir

WORD = re.compile(r"\w+")
ANSWER = re.compile(r"(?im)^\s*(?:answer|a)\s*:")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
K1, B = 1.2, 0.75
SHINGLE, OVERLAP, THRESHOLD = 5, 0.8, 0.6
BLOCK = 4
#: Test items in one index; a larger benchmark is searched one such part after another.
ITEMS_AT_ONCE = 1_000


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Five-word shingles; fewer words are one shingle."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def question_and_answer(text: str) -> tuple[str, str]:
    """Parts of a test item: around an ``Answer:`` line, else all but the last sentence and that sentence."""
    if found := ANSWER.search(text):
        return text[:found.start()], text[found.end():]
    parts = SENTENCE_END.split(text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


@dataclass
class Frequencies:
    """Test items of a whole benchmark, their average number of words, and the items that hold each word."""

    items: int
    average: float
    documents: dict[str, int]


@dataclass
class TestItemIndex:
    """Postings (items and weights) of every word, its largest weight in each block, and each item's verification parts
    (shingles of question and answer, and whether the answer is marked)."""

    ids: list
    parts: list[tuple[set, set, bool]]
    longest: int
    threshold: float
    terms: dict[str, int]
    pivots: frozenset[str]
    postings: dict[str, tuple[np.ndarray, np.ndarray]]
    block_best: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[object, str]], threshold: float = THRESHOLD,
              whole: Frequencies | None = None) -> TestItemIndex:
        """Indexes (id, text) pairs; items without words are left out. ``whole`` describes the benchmark that the items
        are a part of; without it they are all of it."""
        words = [(i, t, w) for i, t in items if (w := words_of(t or ""))]
        whole = whole or Frequencies(len(words), sum(len(w) for *_, w in words) / max(1, len(words)),
                                     Counter(t for *_, w in words for t in set(w)))
        n, average = whole.items, whole.average
        # the usual inverse document frequency; words of half of the items or more only decide between equals
        rarity = {t: max(1e-3, math.log((n - d + 0.5) / (d + 0.5))) for t, d in whole.documents.items()}
        found, pivots = defaultdict(list), set()
        for k, (_, _, w) in enumerate(words):
            weights = {t: rarity[t] * f * (K1 + 1) / (f + K1 * (1 - B + B * len(w) / average)) for t, f in Counter(w).items()}
            own = sum(weights.values())
            below = 0.0
            for t, x in sorted(weights.items(), key=lambda p: p[1]):
                found[t].append((k, x / own))
                below += x / own
                if below >= threshold - 1e-9:
                    pivots.add(t)
        postings = {t: (np.array([k for k, _ in p]), np.array([x for _, x in p])) for t, p in found.items()}
        terms = {t: i for i, t in enumerate(postings)}
        block_best = np.zeros((len(terms), len(words) // BLOCK + 1), np.float32)
        for t, (k, x) in postings.items():
            np.maximum.at(block_best[terms[t]], k // BLOCK, x)
        parts = [(*(shingles(words_of(p)) for p in question_and_answer(t)), bool(ANSWER.search(t))) for _, t, _ in words]
        return cls([i for i, *_ in words], parts, max((len(w) for *_, w in words), default=0),
                   threshold, terms, frozenset(pivots), postings, block_best)

    def retrieve(self, words: set[str]) -> list[tuple[int, float]]:
        """(item, share covered) of every item that the words cover by at least the threshold."""
        if self.pivots.isdisjoint(words):
            return []
        known = list(self.terms.keys() & words)
        bound = self.block_best[[self.terms[t] for t in known]].sum(0)
        if bound.max() < self.threshold - 1e-4:
            return []
        item = np.concatenate([self.postings[t][0] for t in known])
        weight = np.concatenate([self.postings[t][1] for t in known])
        alive = bound[item // BLOCK] >= self.threshold - 1e-4
        score = np.bincount(item[alive], weight[alive])
        return [(int(k), float(score[k])) for k in np.flatnonzero(score >= self.threshold - 1e-9)]

    def search(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Item -> (share covered, question overlap, answer overlap) for every item leaked into a text.

        Passages are twice as long as the longest item and overlap by half, so one of them holds any copied item whole.
        """
        words, size, leaked = words_of(text), max(1, self.longest), {}
        for start in range(0, max(1, len(words) - size), size):
            passage = words[start:start + 2 * size]
            found = self.retrieve(set(passage))
            if not found:
                continue
            own = {tuple(passage[i:i + n]) for n in range(1, SHINGLE + 1) for i in range(len(passage) - n + 1)}
            for k, share in found:
                *parts, marked = self.parts[k]
                question, answer = (len(p & own) / len(p) if p else 1.0 for p in parts)
                repeated = min(question, answer) if marked else sum(len(p & own) for p in parts) / sum(map(len, parts))
                if repeated >= OVERLAP and (share, question, answer) > leaked.get(k, (0.0,)):
                    leaked[k] = share, question, answer
        return leaked


def _indexes(items: DataFrame, id_col: str, text_col: str):
    """One index for each part of the benchmark, so that neither driver nor task holds more than a part. Words weigh the
    same in all of them."""
    parts = -(-items.count() // ITEMS_AT_ONCE)
    if parts <= 1:
        chosen = items.select(id_col, text_col).orderBy(id_col, text_col)
        yield from (TestItemIndex.build([tuple(r) for r in chosen.collect()]) for _ in range(parts))
        return
    ensure_checkpoint_dir(items.sparkSession)
    part_of = F.pmod(F.xxhash64(id_col, text_col), F.lit(parts))

    def run(batches):
        for batch, texts in text_chunks(batches):
            words = [words_of(t) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, words), pa.int64()),
                                              pa.array([sorted(set(w)) for w in words], pa.list_(pa.string()))],
                                             names=["part", "length", "words"])

    words = (items.select(part_of.cast("long").alias("part"), text_col)
             .mapInArrow(run, "part long, length long, words array<string>").where("length > 0"))
    n, average = words.agg(F.count("*"), F.avg("length")).first()
    counts = (words.select("part", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("documents"), F.collect_set("part").alias("parts")).checkpoint())
    for k in range(parts):
        documents = dict(map(tuple, counts.where(F.array_contains("parts", F.lit(k).cast("long")))
                             .select("word", "documents").collect()))
        chosen = items.where(part_of == k).select(id_col, text_col).orderBy(id_col, text_col)
        yield TestItemIndex.build([tuple(r) for r in chosen.collect()], whole=Frequencies(n, average or 0.0, documents))


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and test item that it contains: both ids, ``share`` (BM25), ``question``, ``answer``.

    Documents without a leak have no row. Null and empty texts or items match nothing; repeated rows repeat their
    matches; an empty table on either side gives an empty result; other columns are not read.
    """
    schema = T.StructType([field(docs, id_col), field(items, item_col),
                           *(T.StructField(n, T.DoubleType()) for n in ("share", "question", "answer"))])
    result = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            from pyspark.sql.pandas.types import to_arrow_schema

            names, index = to_arrow_schema(schema), shared.value
            for part, texts in text_chunks(batches):
                rows = [(key, index.ids[k], *found) for key, text in zip(part.column(0).to_pylist(), texts)
                        for k, found in index.search(text).items()]
                columns = list(zip(*rows)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, names)], schema=names)

        result = result.unionByName(docs.select(id_col, text_col).mapInArrow(run, schema))
    return result


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no test item, unchanged."""
    for index in _indexes(items, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = keep_rows(docs, text_col, lambda shared=shared: lambda texts: [not shared.value.search(t) for t in texts])
    return docs
