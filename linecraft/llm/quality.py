"""Document quality from supervised subword embeddings.

A document is the average of learned vectors, one for each word, each character n-gram of its words and each pair of
neighbouring words, found by hashing into a fixed number of rows; a softmax layer on the average gives the probability
of good quality. Vectors and layer are trained together by stochastic gradient descent in numpy, on a bounded sample of
labelled documents that Spark turns into compact bags of features.

Once trained, the layer is linear in the vectors, so each feature has one number and scoring a document is a sum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.columns import field, keep_rows, text_chunks

BUCKETS, DIMENSIONS = 1 << 17, 16
#: Texts are hashed in segments of about so many characters, so that a text of any length fits in memory.
SEGMENT_CHARS = 1 << 20
#: Odd multipliers of the hashes.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def _row(hashes: np.ndarray) -> np.ndarray:
    """Feature rows of 32-bit hashes: the high bits after one more mixing."""
    return ((hashes ^ (hashes >> np.uint32(15))) * MULTIPLIERS[0]) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def segments(text: str):
    """The words of a text joined by single spaces, in pieces that end between words."""
    words = text.split()
    if len(text) <= SEGMENT_CHARS:
        return [words] if words else []
    step = max(1, len(words) * SEGMENT_CHARS // len(text))
    return [words[i:i + step] for i in range(0, len(words), step)]


def feature_rows(words: list[str]) -> np.ndarray:
    """Feature rows of a run of words: each word, the 3- and 4-grams within it (a space marking its ends), each pair."""
    c = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32)
    space = c == 32
    m = MULTIPLIERS
    three = c[:-2] * m[0] + c[1:-1] * m[1] + c[2:] * m[2]
    four = three[:-1] + c[3:] * m[3] + np.uint32(4)
    edges = np.flatnonzero(space)
    inside = np.arange(len(c), dtype=np.uint32) - np.repeat(edges, np.diff(np.r_[edges, len(c)])).astype(np.uint32)
    word = np.add.reduceat((c ^ m[1]) * (inside * m[2] + m[3]), edges[:-1], dtype=np.uint32)
    pairs = word[:-1] * m[2] + word[1:] * m[3]
    middle = space[1:-1]
    return np.concatenate([_row(word), _row(three[~middle]), _row(four[~(middle[:-1] | middle[1:])]), _row(pairs)])


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature rows of a text and their shares of all its features."""
    counts = np.zeros(BUCKETS)
    for words in segments(text):
        counts += np.bincount(feature_rows(words), minlength=BUCKETS)
    rows = np.flatnonzero(counts)
    return rows.astype(np.int32), (counts[rows] / max(1.0, counts.sum())).astype(np.float32)


def labelled_bags(docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id",
                  text_col: str = "text") -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Bags and labels of at most ``limit`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_y"))
              .orderBy(F.xxhash64("_id"), "_y").limit(limit))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_id", "_y", "_text")

    def run(batches):
        for part, texts in text_chunks(batches):
            bags = [bag(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([r.tobytes() for r, _ in bags], pa.binary()),
                 pa.array([w.tobytes() for _, w in bags], pa.binary())], names=["_id", "_y", "rows", "weights"])

    schema = T.StructType([field(docs, id_col, "_id"), T.StructField("_y", T.IntegerType()),
                           T.StructField("rows", T.BinaryType()), T.StructField("weights", T.BinaryType())])
    found = rows.mapInArrow(run, schema).collect()  # at most ``limit`` rows
    found.sort(key=lambda r: (crc32(str(r[0]).encode()), r[0], r[1], r[2]))  # arrival order differs from run to run
    return [(np.frombuffer(r["rows"], np.int32), np.frombuffer(r["weights"], np.float32), r["_y"]) for r in found]


@dataclass(frozen=True)
class QualityModel:
    """One weight per feature row, and a bias: the difference between the two classes' softmax inputs."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of label 1."""
        total, size = 0.0, 0
        for words in segments(text):
            rows = feature_rows(words)
            total += float(self.weights[rows].sum(dtype=np.float64))
            size += len(rows)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total / max(1, size) + self.bias))))


def _bounded(v: np.ndarray) -> np.ndarray:
    """The vector, shortened to length 5 if it is longer: a single odd document cannot make training diverge."""
    return v * min(1.0, 5.0 / (float(np.linalg.norm(v)) + 1e-9))


def train(bags: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 8, rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over single documents with a falling step; one class alone gives a constant."""
    labels = np.array([y for _, _, y in bags])
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(BUCKETS, np.float32), math.log(share / (1 - share)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            rows, share, label = bags[i]
            step = rate * (1 - done / steps)
            done += 1
            own = vectors[rows]
            mean = share @ own
            z = layer @ mean + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[label] -= 1
            if len(rows):  # relative to the largest share, so that long and short documents move vectors alike
                vectors[rows] = own - step * (share / share.max())[:, None] * _bounded(p @ layer)
            layer -= step * np.outer(p, _bounded(mean))
            bias -= 0.1 * step * p
    difference = layer[1] - layer[0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", limit: int = 3000,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Trains on at most ``limit`` labelled documents (0 or 1 in ``label_col``); null labels are left out.

    Null texts are empty and repeated rows count as often as they occur. Without labelled documents every text scores 0.5;
    other columns are not read.
    """
    return train(labelled_bags(docs, labels, label_col, limit, id_col, text_col))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of every row, from its text alone.

    Null, empty and blank texts get the score of the bias. Repeated rows score alike; an empty table gives an empty
    result; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for part, texts in text_chunks(batches):
            scores = list(map(model.score, texts))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, T.StructType([field(docs, id_col), T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``threshold``, unchanged.

    Null, empty and blank texts are judged by the bias. Repeated rows stay or go together; an empty table stays empty; other
    columns are carried along whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_test():
        model = shared.value
        return lambda texts: [model.score(t) >= threshold for t in texts]

    return keep_rows(docs, text_col, make_test)
