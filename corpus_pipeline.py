"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept. Stages hand over Parquet tables in shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.filters import with_likely
from tickerpulse.llm.languages import UNKNOWN, identify_languages, language_profiles
from tickerpulse.llm.line_dedup import drop_repeated_lines
from tickerpulse.llm.mixing import keyword_topic, mix_sources
from tickerpulse.llm.near_duplicates import near_duplicates
from tickerpulse.llm.packing import pack_documents
from tickerpulse.llm.queries import TOPICS
from tickerpulse.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document the language it is written in; those without any (null, no letters) go."""
    named = identify_languages(docs, language_profiles(docs, "text", "lang"))
    return named.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat an earlier one; documents of which nothing is left go."""
    shorter = drop_repeated_lines(docs).where("lines_dropped = 0 or text rlike '[^ \\\\x09-\\\\x0D]'")
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    judged = near_duplicates(docs, percent=80).groupBy(F.col("doc_id").alias("_gone")).agg(F.bool_or("kept").alias("kept"))
    gone = stored(judged.where("not kept").select("_gone"), "near-copies")
    # Few documents go, so the texts of most others need not be shuffled to find out.
    marked = with_likely(docs, F.col("doc_id").cast("long"), gone, F.col("_gone"), "_doubtful")
    doubtful = marked.where("_doubtful")
    doubtful = doubtful.join(gone, doubtful["doc_id"].eqNullSafe(gone["_gone"]), "left_anti")
    return marked.where("not _doubtful").union(doubtful).select(docs.columns)


def balanced_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics are more evenly represented."""
    return mix_sources(docs, keyword_topic(F.col("text"), TOPICS)).where("sampled").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", first_lines),
    ("MinHash near-dedup", one_of_each_group),
    ("mixing", balanced_mix),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
