"""The text operations applied to whole landed tables.

Each query takes ``(spark, base_dir)`` and returns one row per document,
page or piece, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (contamination, jaccard, packing, passages, personal_data, shards, syncmers,
                          toxicity, warc, whitening)
from tidepool.llm.folders import new_folder
from tidepool.sources.tables import read_table

SHA256_BITS = 256


def held_out(id_column: str) -> F.Column:
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of documents not held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id"))
    lexicon = toxicity.learned_lexicon(docs, labels)
    return (toxicity.toxicity_scores(docs, lexicon)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document after shuffling all of them into 16 shards.

    Shards follow the law ``rows``: their row counts differ by one at most.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return (shards.write_shards(read_table(spark, base_dir, "documents"))
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return jaccard.near_duplicates(read_table(spark, base_dir, "documents")).drop("document")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    records = warc.read_archives(spark, path).select(
        "page_id", "record_type", "refers_to", "payload_digest",
        F.length("payload").cast("long").alias("payload_bytes"))
    # a revisit's payload is that of the response with the same digest
    full = (records.where("record_type = 'response'").groupBy("payload_digest")
            .agg(F.max("payload_bytes").alias("stored_bytes")))
    revisits = records.where("record_type = 'revisit'").join(full, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (records.where("record_type = 'response'").select(*columns)
            .unionByName(revisits.withColumn("payload_bytes", F.col("stored_bytes")).select(*columns)))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, as a digest."""
    return (passages.without_repeated_passages(read_table(spark, base_dir, "documents"))
            .select("doc_id", "n_words", "n_removed",
                    F.sha2(F.col("kept").cast("binary"), SHA256_BITS).alias("kept_sha256")))


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens.

    The vocabulary files are in the folder that TOKENIZER_DIR names.
    """
    return (packing.packed(read_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in every document, and whether they make it contaminated."""
    hits = contamination.benchmark_hits(read_table(spark, base_dir, "documents"),
                                        read_table(spark, base_dir, "benchmark"))
    return contamination.contaminated(hits).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.col("item_ids").cast("array<string>"), ",").cast("binary"), SHA256_BITS)
        .alias("items_sha256"), "contaminated")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and offsets of what was found."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    certain = F.col("personal.certain")
    kinds = F.transform(certain, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.FORMS]
    return personal_data.with_personal_spans(docs).select(
        "doc_id", *counts, F.sha2(personal_data.listed(certain).cast("binary"), SHA256_BITS).alias("base_sha256"),
        personal_data.listed(F.concat(certain, F.col("personal.further"))).alias("spans"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and the next document."""
    return syncmers.edited_likeness(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), SHA256_BITS).alias("edited_sha256"),
        syncmers.spelled(F.col("fingerprint")).alias("fingerprint"),
        syncmers.spelled(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def embedding_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the principal components of all of them, a row per component."""
    found = whitening.whitened(read_table(spark, base_dir, "embeddings"))
    return (found.select("vec_id", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "identity_error",
                         F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "own"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "own.whitened", "own.explained",
                    "identity_error"))
