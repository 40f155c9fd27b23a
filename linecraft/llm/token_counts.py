"""Token counts of whole texts without moving a single word between machines.

Counting needs only how many tokens each piece (a word with its leading space, a number, a run of punctuation) has,
not the ids. Two tiers answer that inside the map task:

1. a compact table of frequent pieces, broadcast once. A BPE vocabulary is itself the record of the strings that were
   frequent enough to earn a merge, so the table is built from it: no pass over the corpus, and a size bound (the
   vocabulary's) that the corpus cannot exceed;
2. a cache in each worker process for every other piece, which is encoded the first time it is seen.

There is no shuffle, and the result does not depend on what either tier holds.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.columns import field, text_chunks
from linecraft.llm.tokenizer import encoder, read_spec

#: The vocabulary's split rule for Latin text, in the terms of Python's re module.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters that re classes otherwise than the vocabulary's rule, and all beyond Latin letters, spaces and common
#: punctuation: texts with any of them are encoded whole.
OTHER_SCRIPT = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-˿]")
#: Pieces held by a worker's cache before it starts afresh, and the longest piece it holds.
CACHE_PIECES, CACHE_CHARS = 400_000, 64


class PieceLengths(dict):
    """Token count of each piece: starts as the frequent table, and encodes and remembers what is missing."""

    def __init__(self, frequent: dict[str, int], encode):
        super().__init__(frequent)
        self._frequent, self._encode = frequent, encode

    def __missing__(self, piece: str) -> int:
        n = len(self._encode(piece))
        if len(piece) <= CACHE_CHARS:
            if len(self) >= len(self._frequent) + CACHE_PIECES:
                self.clear()
                self.update(self._frequent)
            self[piece] = n
        return n


def frequent_lengths(spec: str) -> dict[str, int]:
    """Token count of every vocabulary entry that can stand as a piece of its own."""
    enc = encoder(spec)
    found = {}
    for raw in enc.token_byte_values():
        try:
            piece = raw.decode("utf-8")
        except UnicodeDecodeError:  # part of a character
            continue
        if PIECES.fullmatch(piece) and PIECES.match(piece).end() == len(piece) and not OTHER_SCRIPT.search(piece):
            found[piece] = len(enc.encode_ordinary(piece))
    return found


def count_text(text: str, lengths: PieceLengths, enc, special: re.Pattern | None) -> int:
    """Tokens of one text, special strings counting as one token each."""
    if OTHER_SCRIPT.search(text):
        return len(enc.encode_to_numpy(text, allowed_special="all"))
    parts = special.split(text) if special else [text]
    return len(parts) - 1 + sum(sum(map(lengths.__getitem__, PIECES.findall(part))) for part in parts)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """One row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (n_tokens > limit).

    Null and empty texts have 0 bytes and 0 tokens; repeated rows and null ids are counted like any other; an empty
    table gives an empty result. Other columns are not read, so their names cannot clash.
    """
    spec = read_spec(tokenizer_path)
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(spec))

    def run(batches):
        enc = encoder(spec)
        lengths = PieceLengths(table.value, enc.encode_ordinary)
        special = re.compile("|".join(map(re.escape, sorted(enc.special_tokens_set)))) if enc.special_tokens_set else None
        for part, texts in text_chunks(batches):
            counts = [count_text(t, lengths, enc, special) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64())],
                                             names=[id_col, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col))
    schema = T.StructType([field(docs, id_col), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
