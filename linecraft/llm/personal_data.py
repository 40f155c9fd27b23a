"""Personal data and the words that give it away.

Patterns find the protected entities themselves: e-mail and IP addresses, card and telephone numbers. Masking those is
not enough where the words around them point to the same person, so the corpus is asked how much each word reveals:

* information of an entity e: ``IC(e) = -log2 P(e)``, P being the share of documents that contain it;
* what a word t in the same document discloses: ``PMI(e, t) / IC(e)``, which is 1 if t occurs only where e does and 0 if
  t says nothing about e.

Words that disclose more than a threshold are generalised to what they are (a number, a name, a word); those that disclose
an entity almost fully are removed. Both happen wherever the word stands in a document that contains the entity; elsewhere
there is nothing to hide. One document is enough for a rare entity; where an entity is so common that a word could well
meet it by chance, the word must do so in several.

All counts cover every document. Words are counted in each task before they are shuffled, and an entity or word that a
large part of the corpus shares is one row per task in the counts. A word in too many documents to disclose any entity of
a document is known from a broadcast table of frequent words and never paired.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.columns import field, keep_rows, text_chunks
from linecraft.session import ensure_checkpoint_dir

#: Kinds of span, in the order in which spans with the same start are listed, and what stands for them in the text.
KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
MASKS = {"email": "<email>", "ip": "<ip>", "card": "<card>", "phone": "<phone>", "remove": ""}

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"\w+")

GENERALISE_FROM, REMOVE_FROM = 0.9, 0.98
#: A word discloses nothing if all its meetings with an entity are likelier than this by chance.
CHANCE = 0.05
#: Most entries in the broadcast table of frequent words and entities.
LISTED = 300_000
#: Distinct words counted in a task before they are passed on.
COUNTED_AT_ONCE = 300_000


def find_emails(text: str):
    """Leftmost matches, each from its ``@``: a long run of letters is never tried from every letter."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def valid_ip(match: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.split("."))


def valid_card(match: str) -> bool:
    """12 to 19 digits whose Luhn sum ends in 0."""
    digits = [int(c) for c in match if c.isdigit()]
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every e-mail, IP address, card and telephone number, sorted. Kinds may overlap."""
    found = [(a, 0, b) for a, b in find_emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if valid_ip(m[0])]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if len(m[0]) >= 12 and valid_card(m[0])]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def entity_keys(text: str, spans: list[tuple[int, int, int]]) -> set[int]:
    """The distinct entities of a text, hashed."""
    return {_hash(f"{KINDS[kind]}:{text[start:end].lower()}") for start, kind, end in spans}


def words_outside(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(word, start, end), the word hashed, for every word of a text that touches none of the sorted spans."""
    found, k, covered = [], 0, 0
    for m in WORD.finditer(text):
        start, end = m.span()
        while k < len(spans) and spans[k][0] < end:
            covered = max(covered, spans[k][2])
            k += 1
        if start >= covered:
            found.append((_hash(m[0].lower()), start, end))
    return found


def document_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(key, documents) for every word and every entity of the corpus, hashed."""

    def run(batches):
        words, entities = Counter(), Counter()

        def counted():
            keys = pa.array([*map(_hash, words), *entities], pa.int64())
            return pa.RecordBatch.from_arrays([keys, pa.array([*words.values(), *entities.values()], pa.int64())],
                                              names=["key", "documents"])

        for _, texts in text_chunks(batches):
            for text in texts:
                words.update({w.lower() for w in WORD.findall(text)})
                entities.update(entity_keys(text, find_entities(text)))
                if len(words) + len(entities) >= COUNTED_AT_ONCE:
                    yield counted()
                    words.clear()
                    entities.clear()
        yield counted()

    return docs.select(text_col).mapInArrow(run, "key long, documents long").groupBy("key").agg(
        F.sum("documents").alias("documents"))


def frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """The most frequent keys, sorted, their documents, and a number of documents that no other key exceeds."""
    level = F.floor(F.log2("documents") * 4)
    least, listed = 1, 0
    for at, keys in sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True):
        listed += keys
        if listed > LISTED:
            least = at + 1
            break
    table = counts.where(level >= least).toArrow()
    keys, documents = (table.column(n).to_numpy() for n in ("key", "documents"))
    order = np.argsort(keys)
    return keys[order], documents[order], 2 ** (least / 4)


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``text_key`` (hash of the text) and ``spans`` (array of start, kind, end) of every row."""
    return _scan(docs, id_col, text_col).drop("entities", "words")


def _scan(docs: DataFrame, id_col: str, text_col: str, counts: DataFrame | None = None, total: int = 0) -> DataFrame:
    """The id, ``text_key`` (hash of the text), ``spans`` (start, kind, end), ``entities`` and the ``words`` that are rare
    enough to disclose one of them (word, start, end) of every row; without counts, the last two are empty."""
    shared = None if counts is None else docs.sparkSession.sparkContext.broadcast(frequent(counts))

    def documents(keys, unlisted):
        known, number, _ = shared.value
        if not len(known):
            return np.full(len(keys), unlisted)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, number[at], unlisted)

    def assess(text, spans):
        if not spans or shared is None:
            return [], []
        entities, words = sorted(entity_keys(text, spans)), words_outside(text, spans)
        # a word meets an entity in no more documents than either has, which bounds what it discloses
        most = documents(np.array(entities), shared.value[2]).max()
        bound = max(most, total / max(1, total / most) ** GENERALISE_FROM) * (1 + 1e-9)
        rare = documents(np.array([w[0] for w in words], np.int64), 1) <= bound
        return entities, [w for w, r in zip(words, rare) if r]

    def run(batches):
        structs = lambda rows, names, types: pa.array([[dict(zip(names, x)) for x in r] for r in rows],
                                                      pa.list_(pa.struct(list(zip(names, types)))))
        for part, texts in text_chunks(batches):
            spans = [find_entities(t) for t in texts]
            entities, words = zip(*map(assess, texts, spans)) if texts else ([], [])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(_hash, texts), pa.int64()), structs(spans, ("start", "kind", "end"), [pa.int32()] * 3),
                 pa.array(entities, pa.list_(pa.int64())),
                 structs(words, ("word", "start", "end"), [pa.int64(), pa.int32(), pa.int32()])],
                names=[id_col, "text_key", "spans", "entities", "words"])

    whole, short = T.LongType(), T.IntegerType()
    spans = T.StructType().add("start", short).add("kind", short).add("end", short)
    words = T.StructType().add("word", whole).add("start", short).add("end", short)
    schema = T.StructType([field(docs, id_col), T.StructField("text_key", whole), T.StructField("spans", T.ArrayType(spans)),
                           T.StructField("entities", T.ArrayType(whole)), T.StructField("words", T.ArrayType(words))])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _assessed(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The scanned rows, and (id, text_key, more): for each document with disclosing words, their spans of kind
    generalise or remove."""
    ensure_checkpoint_dir(docs.sparkSession)
    total = docs.count()
    counts = document_frequencies(docs, text_col).checkpoint()
    scanned = _scan(docs, id_col, text_col, counts, total).checkpoint()
    held = scanned.where(F.size("words") > 0)
    pairs = (held.select(F.explode("entities").alias("entity"), F.array_distinct("words.word").alias("words"))
             .select("entity", F.explode("words").alias("word")))
    together = pairs.groupBy("entity", "word").agg(F.count("*").alias("both"))
    of = lambda key, name: counts.select(F.col("key").alias(key), F.col("documents").alias(name))
    share = F.col("with_entity") / F.lit(total)
    pmi = F.log2(F.col("both") * F.lit(total) / (F.col("with_entity") * F.col("with_word")))
    disclosed = (together.join(of("word", "with_word"), "word").join(of("entity", "with_entity"), "entity")
                 .where((F.col("with_entity") < total) & (F.pow(share, F.col("both")) <= CHANCE))
                 .withColumn("disclosure", pmi / -F.log2(share)).where(F.col("disclosure") >= GENERALISE_FROM)
                 .select("entity", "word", F.when(F.col("disclosure") >= REMOVE_FROM, KINDS.index("remove"))
                         .otherwise(KINDS.index("generalise")).alias("kind")))
    places = (held.select(id_col, "text_key", "words", F.explode("entities").alias("entity"))
              .select(id_col, "text_key", "entity", F.explode("words").alias("w")).select(id_col, "text_key", "entity", "w.*"))
    more = (places.join(disclosed, ["entity", "word"]).groupBy(id_col, "text_key", "start", "end").agg(F.max("kind").alias("kind"))
            .groupBy(id_col, "text_key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    return scanned, more


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``text_key`` and ``spans`` (array of start, kind, end; kinds as in ``KINDS``) of every row, sorted.

    Positions count characters, ends are exclusive. Null and empty texts have no spans. Rows that repeat an id and text
    have the same spans; an empty table gives an empty result; other columns are not read.
    """
    scanned, more = _assessed(docs, id_col, text_col)
    more = more.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), "more")
    found = scanned.join(more, scanned[id_col].eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return found.select(id_col, "text_key", F.array_sort(F.concat(
        "spans", F.coalesce("more", F.array().cast(found.schema["spans"].dataType)))).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by what it is; of overlapping spans the first stands for all."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            word = text[start:end]
            name = KINDS[kind]
            parts += [text[done:start], MASKS[name] if name in MASKS else
                      "<number>" if word.isdigit() else "<name>" if word[:1].isupper() else "<word>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text; every row stays, and nulls and other columns are
    unchanged.

    Only texts with entities are moved to meet their disclosing words; all others stay where they are.
    """
    _, more = _assessed(docs, id_col, text_col)
    holding = lambda wanted: keep_rows(docs, text_col, lambda: lambda texts: [bool(find_entities(t)) == wanted for t in texts])
    held = holding(True)
    more = more.groupBy(F.col(id_col).alias("_id")).agg(F.collect_list(F.struct("text_key", "more")).alias("_more"))
    whole = held.select(F.col(id_col).alias("_doc"), F.struct("*").alias("_row"))  # apart from columns of any name
    joined = whole.join(more, F.col("_doc").eqNullSafe(F.col("_id")), "left").select("_row.*", "_more")
    place = docs.columns.index(text_col)

    def run(batches):
        for part, texts in text_chunks(batches, place):
            extra = part.column(part.num_columns - 1).to_pylist()
            masked = []
            for text, known in zip(texts, extra):
                spans = find_entities(text)
                if known and spans:
                    key = _hash(text)
                    spans = sorted(spans + [(s["start"], s["kind"], s["end"]) for k in known if k["text_key"] == key
                                            for s in k["more"]])
                masked.append(mask(text, spans) if spans else None)
            columns = part.columns[:-1]
            columns[place] = pc.coalesce(pa.array(masked, columns[place].type), columns[place])
            yield pa.RecordBatch.from_arrays(columns, names=part.schema.names[:-1])

    return holding(False).unionByName(joined.mapInArrow(run, docs.schema))
