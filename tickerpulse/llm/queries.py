"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickerpulse.llm.fingerprints import fingerprint_edits
from tickerpulse.llm.infilling import fill_in_middle, restored_text
from tickerpulse.llm.languages import identify_languages, language_profiles
from tickerpulse.llm.line_dedup import drop_repeated_lines
from tickerpulse.llm.mixing import keyword_topic, mix_sources
from tickerpulse.llm.near_duplicates import near_duplicates
from tickerpulse.llm.packing import pack_documents
from tickerpulse.llm.personal_data import find_personal_data
from tickerpulse.llm.quality import judge_quality
from tickerpulse.llm.similarity_join import similar_documents
from tickerpulse.llm.token_counts import count_tokens, ranked_scores
from tickerpulse.llm.url_filters import judge_urls

#: Hosts and paths that the page crawl takes or leaves.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Topics by the words that mark them; other texts are general.
TOPICS = {"legal": ["License", "license", "LICENSE", "Licence", "licence"], "contact": ["@", "+"]}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 % or more."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document, over a public vocabulary of 32,000 pieces."""
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return count_tokens(_table(spark, folder, "documents"), ranked_scores(pieces))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language_profiles(documents.where(~held_out), "text", "lang")
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, profiles).drop("text")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the longest URL rule that fits each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of copies whose last third is replaced."""
    return fingerprint_edits(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a checksum of the fixed kinds."""
    found = find_personal_data(_table(spark, folder, "documents"))
    fixed = ["email", "ip", "card", "phone"]

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["stop"]))

    def listed(kinds: list[str]) -> Column:
        return F.array_join(F.concat(*map(named, kinds)), ",")

    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in fixed]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed([*fixed, "secret"]).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat an earlier line but for one word."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is drawn for a balanced mix of sources, languages and topics, and whether it is."""
    documents = _table(spark, folder, "documents")
    mixed = mix_sources(documents, keyword_topic(F.col("text"), TOPICS))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "weight", "sampled")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, with checksums of the result and of the text restored from it."""
    made = fill_in_middle(_table(spark, folder, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more, without a missed link."""
    return similar_documents(_table(spark, folder, "documents"))
