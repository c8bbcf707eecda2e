"""Fill-in-the-middle training texts: the middle of a document moves to its end, behind marks.

Cuts lie between units: a run of letters A-Z is one, and so is every other character. A wavelet matrix holds the class of
each character, its rank queries add up to the number of units that begin before a place, and bisection on them finds
the place of a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1
#: Classes of characters: no letter, the first letter of a run, and a further one.
OTHER, FIRST, FURTHER = 0, 1, 2


class RankedBits:
    """A bit vector with the number of ones before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        words = np.pad(packed, (0, 8 - len(packed) % 8)).view(np.uint64)
        self.words = words.tolist()
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))).tolist()

    def ones(self, end: int) -> int:
        """Ones before place ``end``."""
        return self.before[end >> 6] + (self.words[end >> 6] & ((1 << (end & 63)) - 1)).bit_count()


class WaveletMatrix:
    """Symbols below 2 ** levels, so that the occurrences of any of them before a place are counted in ``levels`` steps."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append((level, RankedBits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` stands before place ``end``."""
        start = 0
        for level, bits, zeros in self.levels:
            if symbol >> level & 1:
                start, end = zeros + bits.ones(start), zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start


class Units:
    """The units of a text: their number ``n``, and where each begins."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
        follows = letter & np.concatenate(([False], letter[:-1]))[: len(letter)]
        self.length, self.classes = len(codes), WaveletMatrix(letter.astype(np.uint8) + follows, 2)
        self.n = self._begun(self.length)

    def _begun(self, end: int) -> int:
        """Units that begin before place ``end``."""
        return self.classes.rank(OTHER, end) + self.classes.rank(FIRST, end)

    def place(self, units: int) -> int:
        """Characters in the first ``units`` units."""
        if units == self.n:
            return self.length
        low, high = units, self.length - 1  # the place where unit number ``units``, from 0, begins
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self._begun(middle + 1) > units else (middle + 1, high)
        return low


def fill_in_middle(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars and text_marked.

    The form ``psm`` is ``<P>prefix<S>suffix<M>middle``, ``spm`` is ``<S>suffix<P>prefix<M>middle``, and ``plain`` is the
    text as it was, without lengths. Plain are ``plain_percent`` of the documents, empty texts and those that hold a mark
    themselves; of the others, ``suffix_first_percent`` are spm. Draws depend on ``seed`` and doc_id alone, so repeated
    rows get equal results. Each part may be empty. A null text is empty. Other columns are ignored.
    """
    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, draws in zip(batch["text"], batch["draws"]):
                units, (h1, h2, h3, h4) = Units(text), (int(draws[i : i + 8], 16) for i in (0, 8, 16, 24))
                if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= 100 - plain_percent:
                    rows.append((units.n, "plain", None, None, text))
                    continue
                a, b = map(units.place, sorted((h1 % (units.n + 1), h2 % (units.n + 1))))
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                if h4 % 100 < suffix_first_percent:
                    rows.append((units.n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"))
                else:
                    rows.append((units.n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"))
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "text_marked"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    number = F.col("doc_id").cast("string")  # as text, numbers next to a null stay exact in pandas
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(number, F.lit(""))), 256)
    return docs.select(number.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws")).mapInPandas(
        marked, "doc_id string, n long, form string, prefix_chars long, middle_chars long, text_marked string").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def restored_text(form: str = "form", marked: str = "text_marked") -> Column:
    """The document's text, put together again from its form and marked text."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(marked, start, -1), end, 1)

    middle = F.substring_index(marked, MIDDLE, -1)
    return (F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(F.col(marked)))
