"""The corpus operators as named jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.chat import rotate_perspectives
from shelfwise.llm.exact_dedup import exact_duplicates
from shelfwise.llm.fill_middle import fill_in_middle, restored_text
from shelfwise.llm.language import detect_languages, train_language_model
from shelfwise.llm.line_dedup import line_links
from shelfwise.llm.manifest import merkle_manifest
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.phrases import drop_repeated_phrases
from shelfwise.llm.quality import clean_lines
from shelfwise.llm.simhash import near_duplicates
from shelfwise.llm.toxicity import score_toxicity, train_toxicity_model
from shelfwise.llm.vectors import near_vectors

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
TAMPERED_FOLDS = 3
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs, held = table(spark, folder, "documents"), held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    return detect_languages(docs, train_language_model(docs.where(~held))).select(
        "doc_id", held.alias("held_out"), F.col("nearest_lang").alias("lang_pred"), "score", "accepted")


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and a digest of the rest."""
    return drop_repeated_phrases(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text_kept", 256).alias("kept_sha256"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document after line cleaning."""
    return clean_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's matching lines: its group, how many links it has, and which lines match an earlier one."""
    return line_links(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from those outside the held-out fold."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held = held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    model = train_toxicity_model(docs.where(~held), labels.where(~held))
    return score_toxicity(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, with every text's digest."""
    return exact_duplicates(table(spark, folder, "documents"), digest_all=True)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences, tokenised with the file in TOKENIZER_DIR."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to near ones and the group they form."""
    return near_vectors(table(spark, folder, "embeddings"))


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for filling in its middle, with digests of the marked text and of the text restored from it."""
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text_marked", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))


def tampering_report(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, held against a copy in which a third of the texts lost their capital letters."""
    received = F.when(held_out(TAMPERED_FOLDS, 0), F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    return merkle_manifest(table(spark, folder, "documents"), received)
