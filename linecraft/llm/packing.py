"""Packing documents into fixed-length training sequences by harmonic size classes.

A sequence of capacity C is divided into k equal slots for k = 1, 2, 3, ...; class k takes pieces that fill a slot of
C // k tokens (nearly) whole, and every sequence of class k holds exactly k of them. Only the last class, for the smallest
pieces, counts tokens: its sequences are filled to the end and the piece that crosses it goes on in the next. Each task fills its own sequences
in one pass, without knowing any other document or worker:

* a document gives off full sequences while it has C tokens or more;
* the rest goes into the class whose slot it fits, if it fills that slot but for ``slack``; otherwise it is cut to fill
  a slot of the next class, and what is left is placed likewise;
* at the end of a task the few unfinished sequences are poured together, cut to fill whole sequences, and the last
  tokens go into sequences whose length is a power of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linecraft.llm.columns import field, text_chunks
from linecraft.llm.tokenizer import encoder, read_spec

#: Share of a slot that may stay empty, and the most slots of a sequence.
SLACK, MOST_SLOTS = 0.02, 64


def cut(length: int, capacity: int, slack: float = SLACK) -> list[tuple[int, int]]:
    """The (slots per sequence, tokens) of each piece of a document, in order. Slots 1 with ``capacity`` is full."""
    pieces = [(1, capacity)] * (length // capacity)
    left = length % capacity
    while left:
        slots = min(capacity // left, MOST_SLOTS)
        if slots == MOST_SLOTS or capacity // slots - left <= slack * (capacity // slots):
            pieces.append((slots, left))
            break
        size = capacity // (slots + 1)
        pieces.append((slots + 1, size))
        left -= size
    return pieces


class SequenceFiller:
    """Places the pieces of one task; rows are (doc key, start, length, ids, doc tokens, sequence, offset)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.open: dict[int, list] = defaultdict(list)
        self.small = 0  # tokens waiting in the last class

    def _close(self, pieces: list) -> list:
        rows, offset = [], 0
        for key, start, ids, total in pieces:
            rows.append((key, start, len(ids), ids.tobytes(), total, self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1
        return rows

    def add(self, key, ids: np.ndarray) -> list:
        """Rows of the sequences that this document completes."""
        rows, start = [], 0
        for slots, size in cut(len(ids), self.capacity):
            waiting = self.open[slots]
            waiting.append((key, start, ids[start:start + size].copy(), len(ids)))
            start += size
            if slots == MOST_SLOTS:
                self.small += size
                if self.small >= self.capacity:
                    rows += self._close_small()
            elif len(waiting) == slots:
                rows += self._close(self.open.pop(slots))
        return rows

    def _close_small(self) -> list:
        """Closes a full sequence of the last class; what crosses its end waits for the next."""
        self.small -= self.capacity
        pieces = self.open.pop(MOST_SLOTS)
        if self.small:
            key, start, ids, total = pieces[-1]
            fits = len(ids) - self.small
            pieces[-1] = (key, start, ids[:fits], total)
            self.open[MOST_SLOTS] = [(key, start + fits, ids[fits:], total)]
        return self._close([p for p in pieces if len(p[2])])

    def finish(self) -> list:
        """Rows of everything still waiting: at most one part-filled sequence of each class."""
        waiting = [p for slots in sorted(self.open) for p in self.open[slots]]
        self.open.clear()
        left = sum(len(p[2]) for p in waiting)
        rows = []
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                key, start, ids, total = waiting.pop()
                taken.append((key, start, ids[:room], total))
                if len(ids) > room:
                    waiting.append((key, start + room, ids[room:], total))
                room -= min(room, len(ids))
            rows += self._close(taken)
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where its tokens lie in the document and in a sequence.

    Columns: the id, ``start`` and ``length`` of the piece in the document's ids (which end with ``end_id``), ``ids``
    (the piece as little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``. Every id of
    every document lies in exactly one piece. Null and empty texts consist of ``end_id`` alone; repeated rows are
    packed once each; an empty table gives an empty result; other columns are not read.
    """
    spec = read_spec(tokenizer_path)
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([field(docs, id_col), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches):
        enc = encoder(spec)
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 36)
        key_type = None
        for part, texts in text_chunks(batches):
            key_type = part.column(0).type
            rows = []
            for key, text in zip(part.column(0).to_pylist(), texts):
                ids = np.append(enc.encode_to_numpy(text, allowed_special="all").astype("<u4"), np.uint32(end_id))
                rows += filler.add(key, ids)
            yield table(rows, key_type)
        if key_type is not None:
            yield table(filler.finish(), key_type)

    def table(rows, key_type):
        types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
