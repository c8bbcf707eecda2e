"""Exact duplicates by progressive refinement: length, then a hash of the first characters, then the full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import WHITE_SPACE, whole

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS, digest_all: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after each run of white space becomes one space; the smallest doc_id
    of equal texts stays. A null text counts as empty. Only texts that share their length and the hash of their
    first ``prefix_chars`` characters with another one are hashed in full; the others have a null text_sha256
    unless ``digest_all`` asks for every text's. Rows that repeat a doc_id and its text count in group_size and
    share one verdict. Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.regexp_replace(whole(F.col("text")), WHITE_SPACE, " ").alias("_norm"))
    texts = texts.select("doc_id", "_norm", F.length("_norm").alias("_length"))
    texts = texts.withColumn("_prefix", F.xxhash64(F.substring("_norm", 1, prefix_chars)))
    keys = texts.select("_length", "_prefix")  # no text travels until both rounds have thinned out the groups
    by_length = texts.groupBy("_length").count().where("count > 1").select("_length")
    by_prefix = (keys.join(by_length, "_length", "left_semi").groupBy("_length", "_prefix").count().where("count > 1")
                 .select("_length", "_prefix"))

    full = F.sha2("_norm", 256)
    suspects = texts.join(by_prefix, ["_length", "_prefix"], "left_semi").select("doc_id", full.alias("text_sha256"))
    groups = (suspects.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    compared = suspects.join(groups, "text_sha256", "left")
    unique = (texts.select("doc_id", "_length", "_prefix", (full if digest_all else F.lit(None).cast("string")).alias("text_sha256"))
              .join(by_prefix, ["_length", "_prefix"], "left_anti"))
    return compared.unionByName(unique, allowMissingColumns=True).select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")
