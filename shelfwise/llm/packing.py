"""Packing of tokenised documents into windows of fixed length with little padding, by best-fit decreasing."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
DOCS_PER_GROUP = 20_000
CACHED_WORDS = 700_000
#: A comma or full stop between a letter and white space: a token of its own either way.
WORD_END = r"([a-z])([.,])([ \n])"
#: Texts are split and encoded in parts of about so many characters.
PART_CHARS = 4_000_000


class OpenWindows:
    """Open windows by remaining capacity: a segment tree over 0..size finds the tightest one that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.ids: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, capacity: int, by: int) -> None:
        at = self.leaves + capacity
        while at:
            self.counts[at] += by
            at >>= 1

    def put(self, window: int, capacity: int) -> None:
        self.ids[capacity].append(window)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, capacity) with the smallest capacity of at least ``need``."""
        at = self.leaves + need
        while not self.counts[at]:
            while at & 1:  # a right child: what lies further right hangs on an ancestor
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.counts[2 * at] else 2 * at + 1
        capacity = at - self.leaves
        self._change(capacity, -1)
        return self.ids[capacity].pop(), capacity


def best_fit_decreasing(lengths: Iterable[int], size: int) -> tuple[list[int], list[int]]:
    """Window number and offset of each length; ``lengths`` must not increase and lie in 1..size."""
    windows, offsets, open_windows, used = [], [], OpenWindows(size), 0
    for length in lengths:
        window, capacity = open_windows.take(length) or (used, size)
        used += window == used
        windows.append(window)
        offsets.append(size - capacity)
        if capacity > length:
            open_windows.put(window, capacity - length)
    return windows, offsets


class WordTokens:
    """Token ids of whole texts, put together from those of their words.

    The tokenizer must ignore case, split at spaces, line ends and around punctuation, and give white space no
    ids, as those with word ends do. Arrow splits the texts and numbers their distinct words, each of which is encoded
    once. Words seen before are kept, up to CACHED_WORDS of them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def _learn(self, distinct: list[str]) -> None:
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, distinct
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            for word, e in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = array("I", e.ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # The names of special tokens keep their case.
        lines = pa.array([t.lower() if t.isascii() and "<|" not in t else t for t in texts], pa.large_string())
        spaced = pc.replace_substring(pc.replace_substring_regex(lines, WORD_END, r"\1 \2\3"), "\n", " ")
        parts = pc.split_pattern(spaced, " ")
        words = parts.flatten().dictionary_encode()
        distinct, at = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        self._learn(distinct)
        own = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        table, starts = np.frombuffer(b"".join(own), "<u4"), np.cumsum(sizes) - sizes
        taken = sizes[at]
        ends = np.concatenate(([0], np.cumsum(taken)))
        ids = table[np.repeat(starts[at] - ends[:-1], taken) + np.arange(ends[-1])]
        return np.split(ids, ends[parts.offsets.to_numpy()[1:-1]])


def tokenise(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The documents' token ids, ``end_id`` last, cut into full windows and a rest: one row per piece.

    Returns doc_id, start, length, ids_crc32, doc_tokens. A null text has the end id only.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = WordTokens(tokenizer_path)
        for batch in batches:
            texts, rows = batch["text"].fillna("").tolist(), []
            sizes = np.cumsum([len(t) for t in texts]) // PART_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
                for i, ids in zip(part, words.encode([texts[i] for i in part])):
                    ids = np.append(ids, np.array(end_id, "<u4"))
                    for start in range(0, len(ids), window):
                        own = ids[start : start + window]
                        rows.append((batch["doc_id"].iat[i], start, len(own), zlib.crc32(own.astype("<u4").tobytes()), len(ids)))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        pieces, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                   docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``window`` tokens.

    Returns doc_id, start, length, ids_crc32 (of the piece's ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset. Documents are dealt by a hash of doc_id into groups of about ``docs_per_group``, each
    packed on its own: full windows stand alone, the rests go longest first to the tightest open window. A null or
    empty text is a piece of one token. Repeated rows are packed once each. No rows give no sequences.
    """
    groups = max(1, -(-docs.count() // docs_per_group))
    dealt = tokenise(docs, tokenizer_path, window, end_id).withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        windows, offsets = best_fit_decreasing(rows["length"].tolist(), window)
        return rows.drop(columns="_group").assign(sequence_id=np.array(windows, "int64") + (int(key[0]) << 32), offset=offsets)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("_group").applyInPandas(
        pack, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
