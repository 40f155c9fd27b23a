"""Toxicity categories predicted one after another by a chain of linear models.

Each category has a sparse logistic model over the words and word beginnings a document contains. Later models also see the probabilities
that the earlier ones gave. In training those come from folds that the document was not part of, so that a later model
learns how far to trust them on new text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.columns import field, text_chunks

WORD = re.compile(r"\w+")
#: Lengths of word beginnings.
STARTS = (3, 5, 7)
#: A word counts in training if so many sampled documents have it.
LEAST_DOCUMENTS = 10
FOLDS, ROUNDS, PENALTY = 3, 60, 1e-3


def word_hashes(text: str) -> set[int]:
    """32-bit hashes of the distinct lower-case words of a text and of their beginnings.

    A beginning stands for all forms of a word, so an insult is known in inflections that training never saw.
    """
    words = set(WORD.findall(text.lower()))
    starts = {w[:n] for n in STARTS for w in words if len(w) > n}
    return {crc32(w.encode("utf-8", "replace")) for w in words} | {crc32(w.encode("utf-8", "replace"), 1) for w in starts}


def _logistic(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class LinearModel:
    """Bias, weights of the earlier categories' probabilities, and the words with a weight."""

    bias: float
    chained: list[float]
    words: dict[int, float]

    def probability(self, hashes: set[int], earlier: list[float]) -> float:
        z = self.bias + sum(map(float.__mul__, self.chained, earlier)) + sum(self.words[h] for h in hashes & self.words.keys())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


class WordTable:
    """Which sampled documents have which words, by row, for words found in several documents."""

    def __init__(self, documents: list[np.ndarray]):
        flat = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
        words, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
        often = seen >= LEAST_DOCUMENTS
        place = np.cumsum(often) - 1
        keep = often[column]
        self.words, self.columns = words[often], place[column][keep].astype(np.int32)
        self.rows = np.repeat(np.arange(len(documents), dtype=np.int32), [len(d) for d in documents])[keep]

    def fit(self, labels: np.ndarray, earlier: np.ndarray, used: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Bias, chained weights and word weights by proximal gradient steps with an L1 penalty, on rows ``used``."""
        mine = used[self.rows]
        rows, columns, n = self.rows[mine], self.columns[mine], max(1, int(used.sum()))
        dense = np.column_stack([np.ones(len(labels)), earlier])
        w, v = np.zeros(len(self.words)), np.zeros(dense.shape[1])
        share = (labels[used].sum() + 0.5) / (n + 1)
        v[0] = math.log(share / (1 - share))
        sum_w, sum_v = np.full(len(w), 1e-8), np.full(len(v), 1e-8)
        for _ in range(ROUNDS):
            z = dense @ v + np.bincount(rows, w[columns], len(labels))
            miss = np.where(used, _logistic(z) - labels, 0) / n
            g, h = np.bincount(columns, miss[rows], len(w)), dense.T @ miss
            sum_w += g * g
            sum_v += h * h
            step = 0.5 / np.sqrt(sum_w)
            w -= step * g
            w = np.sign(w) * np.maximum(0, np.abs(w) - step * PENALTY)
            v -= 0.2 * h / np.sqrt(sum_v)
        return v[0], v[1:], w

    def scores(self, model: tuple[float, np.ndarray, np.ndarray], earlier: np.ndarray) -> np.ndarray:
        bias, chained, w = model
        return _logistic(bias + earlier @ chained + np.bincount(self.rows, w[self.columns], len(earlier)))


def train_chain(documents: list[np.ndarray], labels: np.ndarray) -> list[LinearModel]:
    """One model per label column, in order. ``documents`` are arrays of distinct word hashes."""
    table, models = WordTable(documents), []
    fold, everyone = np.arange(len(documents)) % FOLDS, np.ones(len(documents), bool)
    earlier = np.zeros((len(documents), 0))
    for c in range(labels.shape[1]):
        own = labels[:, c].astype(float)
        bias, chained, w = table.fit(own, earlier, everyone)
        models.append(LinearModel(float(bias), chained.tolist(), {int(table.words[i]): float(w[i]) for i in np.flatnonzero(w)}))
        unseen = np.zeros(len(documents))
        if c + 1 < labels.shape[1]:
            for k in range(FOLDS):
                unseen[fold == k] = table.scores(table.fit(own, earlier, fold != k), earlier)[fold == k]
        earlier = np.column_stack([earlier, unseen])
    return models


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], limit: int = 6000, id_col: str = "doc_id",
                 text_col: str = "text") -> list[LinearModel]:
    """Trains the chain on at most ``limit`` labelled documents, chosen by a hash of their id.

    ``labels`` has a 0/1 column for each category; rows with a null among them are left out.
    Null texts are empty and repeated rows count as often as they occur. Without labelled documents the models are biases of
    0; other columns of ``docs`` are not read.
    """
    complete = labels.select(F.col(id_col).alias("_id"), *(F.col(c).cast("int") for c in categories)).dropna()
    chosen = complete.orderBy(F.xxhash64("_id"), *categories).limit(limit)
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_id", *categories, "_text")

    def run(batches):
        for part, texts in text_chunks(batches):
            hashes = [np.array(sorted(word_hashes(t)), np.uint32).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(hashes, pa.binary())],
                                             names=["_id", *categories, "words"])

    schema = T.StructType([field(docs, id_col, "_id"), *(T.StructField(c, T.IntegerType()) for c in categories),
                           T.StructField("words", T.BinaryType())])
    found = rows.mapInArrow(run, schema).collect()  # at most ``limit`` rows
    found.sort(key=lambda r: (crc32(str(r[0]).encode()), r[0], r["words"]))  # arrival order differs from run to run
    return train_chain([np.frombuffer(r["words"], np.uint32) for r in found],
                       np.array([[r[c] for c in categories] for r in found]).reshape(-1, len(categories)))


def score_toxicity(docs: DataFrame, models: list[LinearModel], categories: list[str], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id and one probability per category (``p_<category>``) for every row.

    Null and empty texts have no words and get the models' biases. Repeated rows score alike; an empty table gives an
    empty result; other columns are not read.
    """
    names = [f"p_{c}" for c in categories]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        for part, texts in text_chunks(batches):
            scores = np.zeros((len(texts), len(names)))
            for i, text in enumerate(texts):
                hashes, earlier = word_hashes(text), []
                for model in shared.value:
                    earlier.append(model.probability(hashes, earlier))
                scores[i] = earlier
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, scores.T)], names=[id_col, *names])

    schema = T.StructType([field(docs, id_col), *(T.StructField(n, T.DoubleType()) for n in names)])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
