"""Words and white space, as every operator of this package understands them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def set_aside(docs: DataFrame, read: list[str], added: list[str]) -> tuple[DataFrame, list[Column]]:
    """The columns ``read``, with all others under names that clash with no working column, and what restores these.

    Columns with the name of one in ``added`` are left out.
    """
    kept = [c for c in docs.columns if c.lower() not in added]
    given = [F.col(f"`{c}`").alias(f"given_{i}") for i, c in enumerate(kept)]
    return docs.select(*read, *given), [F.col(f"given_{i}").alias(c) for i, c in enumerate(kept)]


def words(text: Column) -> Column:
    """The text's words in order; none for a null, empty or blank text."""
    return F.array_remove(F.split(whole(text), WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def shingles(word_array: str, size: int) -> Column:
    """Each run of ``size`` words of a column of words, as a struct (w1, w2, ...); fewer words are one run, with nulls."""
    n = F.size(word_array)
    runs = F.arrays_zip(*[F.slice(word_array, k, F.greatest(n, F.lit(1))).alias(f"w{k}") for k in range(1, size + 1)])
    return F.slice(runs, 1, F.greatest(n - size + 1, F.lit(1)))
