"""Line-first cleaning: drop failing lines, then reject documents that lose too much of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import WORD, set_aside, shingles, whole, words

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LOST_SHARE = 0.5
MIN_NOTICE_SHARE = 0.1

#: A sentence end, closing quotes and brackets after it allowed.
SENTENCE_END = r"[.!?:;…。！？]['\"”’»)\]]*[\x20\x09-\x0D]*$"
#: Marks of menus, tables and symbol noise.
MARKS = r"[#*$%&|<>!›»•·]+"
#: Phrases of legal notices, consent banners and page furniture in lower case, in English, German, French and Spanish.
#: They share one word boundary, so that they are tried at the start of words only.
BOILERPLATE = (r"\b(?:all rights reserved\b|terms of (?:use|service)\b|privacy policy\b|(?:accept|use[sd]?) cookies\b"
               r"|enable javascript\b|click here\b|(?:sign|log) (?:in|up)\b.{0,40}$|subscribe to our\b"
               r"|licensed under\b|released under the\b"
               r"|alle rechte vorbehalten\b|nutzungsbedingungen\b|datenschutzerklärung\b|cookies (?:akzeptieren|zustimmen)\b"
               r"|hier klicken\b|klicken sie hier\b"
               r"|tous droits réservés\b|conditions d['’]utilisation\b|politique de confidentialité|accepte[rz] les cookies\b"
               r"|cliquez ici\b"
               r"|todos los derechos reservados\b|(?:términos|condiciones) de uso\b|política de privacidad\b"
               r"|aceptar? (?:las )?cookies\b|haga clic aquí)")


def _length_of(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose: it ends like a sentence and is no menu, table, notice or symbol noise.

    Marks may be a twentieth of the line, and one more. A line is a notice when phrases of notices are at least
    MIN_NOTICE_SHARE of it. Blank lines pass, as they hold no text to judge.
    """
    ends = line.rlike(SENTENCE_END)
    marked = (_length_of(line, MARKS) - 1) * 20 > F.length(line)
    lower = F.lower(line)
    notice = lower.rlike(BOILERPLATE) & (_length_of(lower, BOILERPLATE) >= MIN_NOTICE_SHARE * F.length(line))
    return (ends & ~notice & ~marked) | ~line.rlike(WORD)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words covered by a window of WINDOW words that the same text holds twice or more.

    Each step is a column that the next one reads several times, so Spark computes it once per row. Only texts
    with a repeated window have their windows sorted and their positions merged.
    """
    df = df.withColumn("_windows", F.when(F.col("n_words") >= WINDOW, F.transform(shingles("_words", WINDOW), lambda run: F.xxhash64(run)))
                       .otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda e, other: F.coalesce(e["h"] == F.get("_sorted", other)["h"], F.lit(False))
    df = df.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda e, j: same(e, j - 1) | same(e, j + 1)), lambda e: e["i"])))
    gaps = F.transform("_starts", lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - i, F.lit(WINDOW))))
    total = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def clean_lines(docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """``docs`` with text_clean, its figures and the verdict kept.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), base_failed, lost_share (of the
    characters in words, by removed lines), text_clean (the lines that pass) and kept. A document is kept when it
    has at least MIN_WORDS words, at most MAX_REPEAT_PERCENT of them in repeated windows, and loses no more than
    ``max_lost_share`` of its text. A null text has no words, so it is rejected with text_clean empty. Repeated
    rows are judged one by one. Columns of ``docs`` with the name of an added one are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_share",
             "text_clean", "kept"]
    df, given = set_aside(docs, ["text"], added)
    df = df.withColumn("_words", words(F.col("text")))
    df = df.withColumns({"n_words": F.size("_words").cast("long"),
                         "word_chars": F.length(F.array_join("_words", "")).cast("long")})
    df = _repeated_words(df).drop("_words", "_windows", "_sorted", "_starts")
    df = df.withColumn("_lines", F.split(whole(F.col("text")), "\n"))
    df = df.withColumns({"_worded": F.filter("_lines", lambda x: x.rlike(WORD)),
                         "_passing": F.filter("_lines", line_passes)})
    df = df.withColumn("text_clean", F.array_join("_passing", "\n"))
    left = F.length(F.regexp_replace("text_clean", r"[\x20\x09-\x0D]+", ""))
    df = df.withColumns({
        "n_symbols": _length_of(whole(F.col("text")), SYMBOLS).cast("long"),
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "lost_share": F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(F.lit(0.0))})
    df = df.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share))
    return df.select(*given, *added)
