"""A training corpus from raw documents, in five stages.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All stages
but the last keep the columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import contamination, jaccard, packing, personal_data, toxicity
from tidepool.llm.folders import written
from tidepool.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the lexicon, learned from the ``labels`` table, finds toxic."""
    return toxicity.without_toxic(docs, toxicity.learned_lexicon(docs, read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return jaccard.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that hold too much of the ``benchmark`` table."""
    return contamination.without_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind; ``n_chars`` follows."""
    found = personal_data.with_personal_spans(docs, name="_personal")
    spans = F.concat("_personal.certain", "_personal.further")
    masked = found.withColumn("text", personal_data.masked(F.col("text"), spans)).drop("_personal")
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences with the corpus's mix of sources."""
    return packing.packed(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
