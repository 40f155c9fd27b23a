"""Ready-made corpus queries over a folder of stored tables, each ``f(spark, tables_dir) -> DataFrame``.

Every query applies one operator of this package, with production settings, to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm import (chat_format, clusters, decontamination, fingerprints, licences, nearest, packing, personal_data,
                           phrases, quality, simhash, token_counts, toxicity)
from linecraft.llm.tokenizer import default_path
from linecraft.sources.tables import read_table

TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), default_path(), limit=512)


def conversation_report(turns: DataFrame) -> DataFrame:
    """Formats chat turns, reads them back from the token ids and digests each conversation."""
    path = default_path()
    return chat_format.conversation_digests(chat_format.read_turns(chat_format.format_turns(turns, path), path))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def in_held_out_fold(id_col: str = "doc_id"):
    """One document in five, by a checksum of its id, never takes part in training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality classifier, trained on labelled documents outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(~in_held_out_fold())
    return quality.fit_quality(read_table(spark, tables_dir, "documents"), labels, "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality_model(spark, tables_dir))
    return scored.select("doc_id", in_held_out_fold().alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = personal_data.personal_spans(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 4)
    of_kind = lambda k: F.filter("spans", lambda s: s["kind"] == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Documents with the fingerprint of their text as ``mark``."""
    return fingerprints.add_fingerprints(docs, {"text": "mark"})


def edit_report(edits: DataFrame) -> DataFrame:
    """How alike documents are to their edited versions and to other documents, by their fingerprints.

    ``edits`` has doc_id, n_chars, ``mark`` (the document's fingerprint), edited_text and ``next_mark`` (the other's).
    """
    marked = fingerprints.add_fingerprints(edits, {"edited_text": "edited_mark"})
    return marked.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                         fingerprints.as_hex(F.col("mark")).alias("fingerprint"),
                         fingerprints.as_hex(F.col("edited_mark")).alias("edited_fingerprint"),
                         fingerprints.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
                         fingerprints.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), default_path(), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that the document repeats."""
    return decontamination.leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are likelier toxic than not, with their probability of being good and of being toxic.

    The chain judges quality first, then toxicity: junk is seldom toxic.
    """
    docs, categories = read_table(spark, tables_dir, "documents"), ["quality", "toxic"]
    models = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"), categories)
    return toxicity.score_toxicity(docs, models, categories).where(F.col("p_toxic") >= TOXIC_FROM)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth vector, by inner product."""
    return nearest.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of vectors, with how tight they are and a digest of each centroid."""
    placed = clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
