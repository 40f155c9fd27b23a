"""Phrases whose words belong together, mined per language from counts of the longest word windows only.

Every word starts one window of ``longest`` words, padded where its piece of text ends. Each task counts its windows; ROLLUP
then sums them over ever shorter prefixes, which gives the count of every shorter phrase without listing phrases length by
length.

Most windows are rare and no rare phrase is wanted. A phrase is at most as frequent as its own beginning, so a first pass
counts all phrases in a table of fixed size, by hash, and windows are padded from the first word on that makes them surely too
rare. On very large corpora the table fills up. Then fewer windows are cut and more rows are shuffled, but counts of frequent
phrases are exact in any case.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.sequence import number_rows
from linecraft.llm.columns import text_chunks
from linecraft.session import ensure_checkpoint_dir

#: Lower-cases A-Z and turns every character that ends a piece into a line feed and every tab into a space.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
#: Bytes of text whose words are held at once.
BLOCK_BYTES = 8_000_000
#: The table has 2^28 counters, summed in slices; one bit of each (32 MB in all) goes to every task of the second pass.
TABLE_BITS, SLICES = 28, 16
#: A phrase that makes up one word in so many is looked up in a broadcast table, which is therefore small at any size.
HOT_SHARE = 2000


def word_blocks(batches, longest: int):
    """Cuts texts (second column) of one group (first column) into blocks of words, in text order.

    Yields (group, distinct words, their numbers in text order, how many words start a window here). Word 0 ends a piece. A
    block also holds the ``longest - 1`` words after those that start a window in it.
    """
    for group, own in texts_by_group(batches):
        data = "\n".join(own).encode("utf-8", "replace").translate(FOLD).replace(b"\n", b" \n ")
        start, words = 0, []
        while start < len(data):
            end = data.find(b" ", start + BLOCK_BYTES)
            end = len(data) if end < 0 else end
            words += filter(None, data[start:end].split(b" "))
            starting = len(words) if end == len(data) else max(0, len(words) - longest + 1)
            number = defaultdict(count(1).__next__, {b"\n": 0})
            ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            yield group, list(number), ids, starting
            start, words = end, words[starting:]


def texts_by_group(batches):
    """(group, texts), gathered until a group has a block of text or all together have four."""
    waiting, size = defaultdict(list), Counter()
    for part, texts in text_chunks(batches):
        for group, text in zip(part.column(0).to_pylist(), texts):
            waiting[group].append(text)
            size[group] += len(text)
        full = list(waiting) if size.total() >= 4 * BLOCK_BYTES else [g for g in waiting if size[g] >= BLOCK_BYTES]
        for group in full:
            del size[group]
            yield group, waiting.pop(group)
    yield from waiting.items()


def growing_phrases(group: str, words: list[bytes], ids: np.ndarray, starts: np.ndarray, longest: int):
    """For 1 word, 2 words and so on from each start: whether they lie in one piece, the last word, and the phrase's counter."""
    seed, last = crc32(group.encode("utf-8", "replace")), len(ids) - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))[ids]
    mixed, whole = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(longest):
        at = np.minimum(starts + k, last)
        whole = whole & (starts + k <= last) & (ids[at] > 0)
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at]
        yield whole, ids[at], (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """One bit for each counter: whether the phrases that share it occur ``least`` times together."""
    size, enough = (1 << TABLE_BITS) // SLICES, min(least, 255)
    schema = "slice int, places binary, seen binary"

    def tally(batches):
        for group, words, ids, starting in word_blocks(batches, longest):
            grown = growing_phrases(group, words, ids, np.flatnonzero(ids[:starting]), longest)
            place, seen = np.unique(np.concatenate([p[whole] for whole, _, p in grown]), return_counts=True)
            cuts = np.searchsorted(place, np.arange(SLICES + 1) * size)
            packed = lambda x, kind: pa.compress(x.astype(kind).tobytes(), "zstd", asbytes=True)
            for i in np.flatnonzero(np.diff(cuts)):
                mine = slice(cuts[i], cuts[i + 1])
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([i], pa.int32()), "places": [packed(np.diff(place[mine], prepend=i * size), np.uint32)],
                    "seen": [packed(np.minimum(seen[mine], 255), np.uint8)]})

    def add(batches):
        current, total = None, None
        for batch in batches:
            for i, places, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if i != current:
                    if current is not None:
                        yield finished(current, total)
                    current, total = i, np.zeros(size, np.uint8)
                seen = np.frombuffer(zstandard.decompress(seen), np.uint8)
                place = np.cumsum(np.frombuffer(zstandard.decompress(places), np.uint32))
                total[place] = np.minimum(total[place] + seen.astype(np.uint16), 255)
        if current is not None:
            yield finished(current, total)

    def finished(i, total):
        return pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "places": [b""], "seen": [np.packbits(total >= enough).tobytes()]})

    summed = texts.mapInArrow(tally, schema).repartition(SLICES, "slice").sortWithinPartitions("slice").mapInArrow(add, schema)
    bits = np.zeros((SLICES, size // 8), np.uint8)
    for row in summed.select("slice", "seen").collect():  # one row for each slice
        bits[row["slice"]] = np.frombuffer(row["seen"], np.uint8)
    return bits.ravel()


def window_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """Group, words ``w1`` to ``w<longest>`` ('' as padding) and ``n`` for the windows of each block of text."""
    known = texts.sparkSession.sparkContext.broadcast(frequent_phrases(texts, longest, least))
    columns = [f"w{i + 1}" for i in range(longest)]

    def tally(batches):
        bits = known.value
        for group, words, ids, starting in word_blocks(batches, longest):
            starts = np.flatnonzero(ids[:starting])
            window, kept = [], np.ones(len(starts), bool)
            for whole, word, place in growing_phrases(group, words, ids, starts, longest):
                kept = kept & whole & (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 > 0)
                window.append(np.where(kept, word, 0))
            code = window[0]
            for column in window[1:]:
                _, first, code, n = np.unique(code * len(words) + column, return_index=True, return_inverse=True, return_counts=True)
            spelled = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(n), pa.string()), *(spelled.take(pa.array(c[first])) for c in window), pa.array(n)],
                                             names=["grp", *columns, "n"])

    return texts.mapInArrow(tally, f"grp string, {', '.join(c + ' string' for c in columns)}, n long")


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``grp``, ``words`` and ``f`` of every phrase of at most ``longest`` words that occurs ``least`` times, and of no words: all."""
    columns = [f"w{i + 1}" for i in range(longest)]
    windows = window_counts(texts, longest, least).groupBy("grp", *columns).agg(F.sum("n").alias("n"))
    # a window that is rare as a whole only counts for its shorter prefixes
    ends = windows.withColumn(columns[-1], F.when(F.col("n") >= least, F.col(columns[-1])).otherwise(""))
    summed = ends.rollup("grp", *columns).agg(F.sum("n").alias("f"))
    phrase = F.array_compact(F.array(*columns))
    return (summed.where("grp is not null").select("grp", phrase.alias("words"), "f")
            .where(~F.array_contains("words", "") & ((F.col("f") >= least) | (F.size("words") == 0))))


def spelled(words) -> F.Column:
    return F.concat_ws(" ", words)


def cut_counts(counts: DataFrame, total: int) -> DataFrame:
    """Every cut of every phrase into a first and a second part: ``k`` words in the first, and the counts ``l`` and ``r``.

    A phrase that holds a large share of all words is a part of very many others. There are few such phrases, so they are
    broadcast; the others are joined by shuffle.
    """
    cuts = counts.where(F.size("words") > 1).select(
        "grp", spelled(F.col("words")).alias("phrase"), F.col("f").alias("a"), "words",
        F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    sides = F.array(F.struct(F.lit(0).alias("side"), spelled(F.slice("words", F.lit(1), F.col("k"))).alias("part")),
                    F.struct(F.lit(1).alias("side"), spelled(F.slice("words", F.col("k") + 1, F.size("words"))).alias("part")))
    parts = cuts.select("grp", "phrase", "a", "k", F.inline(sides))
    known = counts.select("grp", spelled(F.col("words")).alias("part"), "f")
    key, common = ["grp", "part"], F.col("f") > total // HOT_SHARE
    hot = F.broadcast(known.where(common))
    counted = parts.join(hot, key).unionByName(
        parts.join(hot, key, "left_anti").join(known.where(~common), key))
    return counted.groupBy("grp", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r"))


def collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang", no_group: str = "und", least: int = 30,
                 longest: int = 4, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group whose words occur together more than apart.

    Words are runs of anything but spaces and tabs, in lower case (A-Z only), within pieces that end at ``.,;:!?`` and line
    breaks. A phrase has 2 to ``longest`` words and occurs ``a`` >= ``least`` times, overlaps included. Cut in two, it
    scores floor(2,000,000 a / (l + r)), with l and r the counts of its parts; the worst cut counts, of equal ones that with
    the shortest first part. A phrase is left out if a longer one that contains it occurs ``covered_percent`` % as often.

    Returns ``group_col``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the group) and ``score``; equal scores
    are ranked by ``a``, then by the phrase's bytes. A null group is ``no_group``; null and empty texts have no words; repeated
    rows count each time; other columns are not read. A table without such phrases gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit(no_group)).alias("grp"), F.col(text_col))
    counts = phrase_counts(texts, longest, least).checkpoint()
    sizes = counts.where(F.size("words") == 0).select("grp", F.col("f").alias("n"))
    phrases = counts.where(F.size("words") > 0)
    total = sizes.agg(F.sum("n")).first()[0] or 0

    wide = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cut_counts(phrases, total).withColumn("score", F.expr(
        "(cast(a as decimal(19,0)) * 2000000bd) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))"))
    worst = scored.groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = (phrases.where(F.size("words") > 2)
             .select("grp", "f", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("first"))
             .select("*", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")))
    longer = (inner.select("grp", "f", spelled(F.slice("words", F.col("first"), F.col("length"))).alias("phrase"))
              .groupBy("grp", "phrase").agg(F.max("f").alias("longer")))
    kept = worst.join(longer, ["grp", "phrase"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * covered_percent))
    ranked = number_rows(kept.select("grp", "phrase", "a", "cut.*"), ["grp"],
                         [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], "rank").where(F.col("rank") <= top)
    return ranked.join(sizes, "grp").select(F.col("grp").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase",
                                            "a", "l", "r", "n", "score")
