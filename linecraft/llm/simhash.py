"""Near-duplicate documents by SimHash fingerprints, found around the codewords of a covering code.

Two fingerprints that differ in at most ``distance`` bits must be found without comparing all pairs. The 64 bits are cut
into ``distance // 2 + 1`` blocks, so such a pair differs by at most one bit in one of them. For each block the
anchors are the codewords of a perfect Hamming code: every block value lies within covering radius 1 of one of them.
A fingerprint is copied to every anchor within that radius plus the one bit (16 anchors of 31 bits out of 2^26), so the
nearest anchor of either fingerprint of a pair holds both. Fingerprints are compared only at an anchor, and only with
those at home there.

An anchor that is home to very many fingerprints is divided by the same rule: its fingerprints are copied to anchors of their
other bits, in which a near pair again differs by at most one bit in some block. Each part is compared on its own, so a
crowded anchor is spread over many tasks and most of its pairs are never formed.

Equal fingerprints are one row before that. Comparing leaves a spanning forest of each task's links rather than the
links themselves, so a group of n near copies gives fewer than n links per anchor partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.columns import field, text_chunks
from linecraft.llm.components import components
from linecraft.session import ensure_checkpoint_dir

SEED = 42
#: Fingerprint copies compared at once, candidate pairs held at once, and words hashed at once.
ROWS_AT_ONCE, PAIRS_AT_ONCE, WORDS_AT_ONCE = 2_000_000, 4_000_000, 500_000
#: An anchor is divided if it is home to more fingerprints than this; at most so many anchors are divided.
CROWDED, DIVIDED = 10_000, 1_000_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half of its shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, in lower case (A-Z only). A text of fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    last, ones, total = len(words) - size + 1, np.zeros(64, np.int64), 0
    for start in range(0, last, WORDS_AT_ONCE):
        part = words[start:min(last, start + WORDS_AT_ONCE) + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The id and ``fingerprint`` (its 64 bits as a signed long) of every row; null texts are empty."""

    def run(batches):
        for part, texts in text_chunks(batches):
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values)], names=[id_col, "fingerprint"])

    schema = T.StructType([field(docs, id_col), T.StructField("fingerprint", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


class HammingAnchors:
    """Codewords of the longest perfect Hamming code that fits a block of ``width`` bits."""

    def __init__(self, width: int):
        self.checks = (width + 1).bit_length() - 1
        self.length = (1 << self.checks) - 1
        places = range(1, self.length + 1)
        self.parity = [sum(1 << (i - 1) for i in places if i >> c & 1) for c in range(self.checks)]
        # from a value with syndrome s, flipping place s gives its own anchor, and places i and i^s those at distance 2
        steps = np.full((self.length + 1, (self.length + 1) // 2), -1, np.int64)
        steps[0, 0] = 0
        for s in places:
            pairs = [(i, i ^ s) for i in places if i < i ^ s and i != s]
            steps[s] = [1 << (s - 1), *((1 << (i - 1)) | (1 << (j - 1)) for i, j in pairs)]
        self.steps = steps

    def near(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index into values, anchor, whether the value is at home there) for every anchor within distance 2."""
        values = values & self.length_mask
        syndrome = np.zeros(len(values), np.int64)
        for c, mask in enumerate(self.parity):
            syndrome |= (np.bitwise_count(values & mask) & 1).astype(np.int64) << c
        steps = self.steps[syndrome]
        row, column = np.nonzero(steps >= 0)
        return row, values[row] ^ steps[row, column], column == 0

    @property
    def length_mask(self) -> int:
        return (1 << self.length) - 1


def blocks(distance: int, width: int = 64) -> list[tuple[int, int]]:
    """(shift, width) of the blocks of ``width`` bits, of which one differs by at most one bit."""
    n = max(2, distance // 2 + 1)
    edges = [width * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _anchors(bits: np.ndarray, distance: int, width: int):
    """For each block of the low ``width`` bits: where it ends, and (row, anchor, home) with the block's number in the anchor."""
    for i, (shift, size) in enumerate(blocks(distance, width)):
        part = ((bits >> np.uint64(shift)) & np.uint64((1 << size) - 1)).astype(np.int64)
        row, anchor, home = HammingAnchors(size).near(part)
        yield shift, size, row, anchor | (i << 40), home


def anchor_copies(values: np.ndarray, distance: int, crowded: np.ndarray) -> list[np.ndarray]:
    """Columns (anchor, fingerprint, home) of every copy; copies at ``crowded`` anchors go to parts of these."""
    copies, bits = [], values.view(np.uint64)
    for shift, size, row, anchor, home in _anchors(bits, distance, 64):
        full = np.isin(anchor, crowded)
        copies.append((anchor[~full], values[row[~full]], home[~full]))
        row, anchor, home = row[full], anchor[full], home[full]
        if len(row):
            above = np.uint64(shift + size)
            low = bits[row] & np.uint64((1 << shift) - 1)
            others = low if above == 64 else low | (bits[row] >> above << np.uint64(shift))
            for _, _, inner, part, inner_home in _anchors(others, distance, 64 - size):
                mixed = (anchor[inner].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ part.view(np.uint64)
                copies.append((mixed.view(np.int64), values[row[inner]], home[inner] & inner_home))
    return [np.concatenate(column) for column in zip(*copies)]


def link_at_anchors(anchor: np.ndarray, value: np.ndarray, at_home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share an anchor (rows sorted by anchor), reduced to a spanning forest."""
    nodes, node = np.unique(value, return_inverse=True)
    root = np.arange(len(nodes))
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    group = np.repeat(np.arange(len(starts)), sizes)
    home = np.flatnonzero(at_home & (sizes[group] > 1))
    reach, bits = np.cumsum(sizes[group[home]]), value.view(np.uint64)
    done = 0
    while done < len(home):
        upto = max(done + 1, int(np.searchsorted(reach, (reach[done - 1] if done else 0) + PAIRS_AT_ONCE, "right")))
        mine = home[done:upto]
        count = sizes[group[mine]]
        left = np.repeat(mine, count)
        right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[group[mine]], count)
        near = np.bitwise_count(bits[left] ^ bits[right]) <= distance
        a, b = node[left[near]], node[right[near]]
        while len(a):  # hook the larger root under the smaller, then flatten, until both ends of each link agree
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (flat := root[root]).tobytes() != root.tobytes():
                root = flat
        done = upto
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def crowded_anchors(values: DataFrame, distance: int) -> np.ndarray:
    """The anchors that are home to more than ``CROWDED`` fingerprints, or to more than keeps them within ``DIVIDED``."""

    def homes(batches):
        for batch in batches:
            for _, _, _, anchor, home in _anchors(batch.column(0).to_numpy().view(np.uint64), distance, 64):
                yield pa.RecordBatch.from_arrays([pa.array(anchor[home])], names=["anchor"])

    least = max(CROWDED, len(blocks(distance)) * values.count() // DIVIDED)
    counts = values.mapInArrow(homes, "anchor long").groupBy("anchor").count()
    return counts.where(F.col("count") > least).select("anchor").toArrow().column(0).to_numpy()


def fingerprint_links(values: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``values`` (one long column) as all near pairs would."""
    values = values.where(F.col(values.columns[0]).isNotNull())
    crowded = values.sparkSession.sparkContext.broadcast(crowded_anchors(values, distance))

    def spread(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                columns = anchor_copies(batch.column(0)[start:start + 2_000].to_numpy(), distance, crowded.value)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "value", "home"])

    def compare(batches):
        held, rows = [], 0

        def links(columns):
            a, b = link_at_anchors(*columns, distance)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows >= ROWS_AT_ONCE and held[0][0][0] != held[-1][0][-1]:
                columns = [np.concatenate(c) for c in zip(*held)]
                cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last anchor may go on in the next batch
                yield links([c[:cut] for c in columns])
                held, rows = [[c[cut:] for c in columns]], len(columns[0]) - cut
        if rows:
            yield links([np.concatenate(c) for c in zip(*held)])

    copies = values.mapInArrow(spread, "anchor long, value long, home boolean")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          distance: int = 3) -> DataFrame:
    """The id, ``fingerprint`` (signed long) and ``component_id`` of every row.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits; ``component_id`` is the smallest
    id reachable over links, the document's own included. Null and empty texts share fingerprint 0 and are linked like
    any other. Repeated rows fall into one component; null ids never become a component's id while it has others. An
    empty table gives an empty result; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = marks.groupBy("fingerprint").agg(F.min(id_col).alias("_first")).checkpoint()
    roots = components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root")))
    names = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    return marks.join(rooted.join(names, "_root").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       distance: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay when every near-duplicate group keeps the document with its smallest id.

    Of rows that repeat a kept id one stays. Rows without an id cannot be named by a group and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, distance)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_kept")).distinct()
    whole = docs.select(F.col(id_col).alias("_doc"), F.struct("*").alias("_row"))  # apart from columns of any name
    once = (whole.join(kept, F.col("_doc") == F.col("_kept"))
            .withColumn("_copy", F.row_number().over(Window.partitionBy("_doc").orderBy("_doc"))).where("_copy = 1"))
    return once.select("_row.*").unionByName(docs.where(F.col(id_col).isNull()))
