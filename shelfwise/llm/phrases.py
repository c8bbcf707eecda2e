"""Removal of passages that an earlier document already holds, with automata of the repeated phrases.

Documents are dealt by doc_id into chunks of about equal bytes that follow each other. Hashes of all runs of ``window`` words tell which
of them several chunks share. Each chunk sends the words of such a run to the next one that holds it, so no chunk serves
many others, and each compiles what it got, with what its own documents repeat, into Aho-Corasick automata. All documents of the chunk
then stream through these, which finds every occurrence by the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

WINDOW = 13
CHUNK_BYTES = 8_000_000
BLOCKS_PER_AUTOMATON = 50_000
PLACES_COMPARED = 8  # beyond, a block's runs are looked up instead of compared place by place
BLOCK_BYTES = 1_000_000
DIGITS = 3
UNKNOWN, TEXT_END, PASSAGE_END = "\x01" * DIGITS, "\x02", "\x03"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SHARED = -(1 << 63)  # the first document of a phrase that an earlier chunk holds


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space."""
    codes = np.frombuffer(data + b" ", np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    powers = np.cumprod(np.full(int(place.max()) + 1, FACTOR))
    terms = np.where(space, 0, codes.astype(np.uint64) + np.uint64(1))[starts[0] :] * powers[place]
    return _mixed(np.add.reduceat(terms, starts - starts[0]))


class Runs:
    """The runs of ``window`` words within each of some texts: their hash, text and first word."""

    def __init__(self, texts: list[bytes], window: int):
        hashes, text, first = [], [], []
        sizes = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
        for block in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
            for i in block:
                words = word_hashes(texts[i])
                n = len(words) - window + 1
                if n > 0:
                    total = np.zeros(n, np.uint64)
                    for k in range(window):
                        total = total * FACTOR + words[k : k + n]
                    hashes.append(_mixed(total)), text.append(np.full(n, i, np.int32)), first.append(np.arange(n, dtype=np.int32))
        empty = np.zeros(0, np.int32)
        self.hash = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.text, self.first = (np.concatenate(x) if x else empty for x in (text, first))

    def passages(self, texts: list[bytes], at: np.ndarray, window: int) -> Iterator[tuple[int, bytes]]:
        """The runs with the sorted numbers ``at``, those that overlap merged: (text, words joined by a space)."""
        if not len(at):
            return
        cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(self.text[at]) != 0)) + 1
        held, words = -1, []
        for a, b in zip(at[np.concatenate(([0], cuts))], at[np.concatenate((cuts - 1, [len(at) - 1]))]):
            if self.text[a] != held:
                held = self.text[a]
                words = texts[held].split()
            yield int(held), b" ".join(words[self.first[a] : self.first[b] + window])


def _texts(rows: pd.DataFrame) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in rows["text"]]


class PhraseAutomata:
    """Aho-Corasick automata over words, which find every run of ``window`` words of given passages.

    The automata hold short blocks that follow each other in the passages. Every run within a passage has a whole block
    in it, so the words beside a block's occurrence tell whether such a run is there.
    """

    def __init__(self, passages: list[tuple[int, bytes]], window: int):
        self.window, self.symbols = window, {}
        self.block = DIGITS * ((window + 1) // 2)
        self.side = DIGITS * window - self.block
        coded, places, at = [PASSAGE_END * self.side], {}, self.side
        for first, passage in passages:
            text = "".join([self._symbol(w) for w in passage.split(b" ")])
            for i in range(0, len(text) - self.block + 1, self.block):
                places.setdefault(text[i : i + self.block], []).append((at + i, first))
            coded += [text, PASSAGE_END * self.side]
            at += len(text) + self.side
        self.passages = "".join(coded)
        self.blocks = [(b, found if len(found) <= PLACES_COMPARED else self._runs_at(found)) for b, found in places.items()]

    def _symbol(self, word: bytes) -> str:
        """A code of DIGITS characters for each word: few branches a node keep the automaton fast.

        The first character is from a range of its own, so a block matches at the start of a word only.
        """
        if (known := self.symbols.get(word)) is None:
            n = len(self.symbols)
            known = self.symbols[word] = chr(256 + (n & 63)) + chr(64 + (n >> 6 & 63)) + chr(1024 + (n >> 12))
        return known

    def _around(self, text: str, at: int) -> str:
        """The block at a place with the words on both sides that a run with it can reach."""
        return text[at - self.side : at + self.block + self.side]

    def _runs(self, around: str) -> list[str]:
        return [around[k : k + self.block + self.side] for k in range(0, self.side + 1, DIGITS)]

    def _runs_at(self, places: list[tuple[int, int]]) -> dict[str, int]:
        """Every run with a block at one of many places, and the first document that holds it."""
        found: dict[str, int] = {}
        for at, first in places:
            for run in self._runs(self._around(self.passages, at)):
                if PASSAGE_END not in run and found.get(run, first) >= first:
                    found[run] = first
        return found

    def _matches(self, around: str, places: list[tuple[int, int]] | dict[str, int], own: int) -> set[int]:
        """Which of the runs within ``around`` a smaller id holds, by their numbers."""
        if isinstance(places, dict):
            return {k for k, run in enumerate(self._runs(around)) if places.get(run, own) < own}
        found: set[int] = set()
        for at, first in places:
            if first < own:
                there = self._around(self.passages, at)
                if there == around:
                    return set(range(self.side // DIGITS + 1))
                found.update(k for k, (a, b) in enumerate(zip(self._runs(around), self._runs(there))) if a == b)
        return found

    def covered(self, texts: list[list[bytes]], ids: list[int]) -> list[np.ndarray]:
        """For each text, which words lie in a run that a smaller id holds."""
        import ahocorasick

        edge = TEXT_END * self.side
        coded = [edge + "".join([self.symbols.get(w, UNKNOWN) for w in words]) + edge for words in texts]
        starts = [np.zeros(len(t) + 1, bool) for t in texts]
        for at in range(0, len(self.blocks), BLOCKS_PER_AUTOMATON):
            automaton = ahocorasick.Automaton()
            for block, places in self.blocks[at : at + BLOCKS_PER_AUTOMATON]:
                automaton.add_word(block, places)
            automaton.make_automaton()
            for text, own, start in zip(coded, ids, starts):
                for end, places in automaton.iter(text):
                    begin = end + 1 - self.block
                    for k in self._matches(self._around(text, begin), places, own):
                        start[(begin - self.side) // DIGITS - self.side // DIGITS + k] = True
        return [self._words_of(s) for s in starts]

    def _words_of(self, starts: np.ndarray) -> np.ndarray:
        """The words of the runs that begin at the marked words."""
        edges = np.zeros(len(starts) + self.window, np.int32)
        edges[: len(starts)] += starts
        edges[self.window :] -= starts
        return np.cumsum(edges)[: len(starts) - 1] > 0


def _range_of(bounds: np.ndarray) -> Column:
    """How many of the sorted bounds are not above the row's doc_id."""
    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right"))

    return place("doc_id")


def chunk_bounds(rows: DataFrame, chunk_bytes: int) -> np.ndarray:
    """The first doc_id of every chunk but the first.

    A chunk holds the documents that begin within its ``chunk_bytes`` of all texts in order of doc_id, so only its
    last document can reach beyond them.
    """
    sizes = materialize(rows.groupBy("doc_id").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")), "text-sizes")
    n = -(-(sizes.agg(F.sum("bytes")).first()[0] or 0) // chunk_bytes)
    if n < 2:
        return np.zeros(0, np.int64)
    ranged = sizes.withColumn("range", _range_of(np.array(sizes.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n))))
    before, offsets = 0, []
    for at, size in ranged.groupBy("range").agg(F.sum("bytes")).orderBy("range").collect():
        offsets.append((at, before))
        before += size
    begin = F.col("before") + F.sum("bytes").over(Window.partitionBy("range").orderBy("doc_id")) - F.col("bytes")
    placed = ranged.join(F.broadcast(rows.sparkSession.createDataFrame(offsets, "range long, before long")), "range")
    starts = placed.select("doc_id", F.floor(begin / chunk_bytes).alias("chunk")).groupBy("chunk").agg(F.min("doc_id").alias("start"))
    return np.sort(np.array([r["start"] for r in starts.collect()], np.int64))[1:]


def drop_repeated_phrases(docs: DataFrame, window: int = WINDOW, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: doc_id (a whole number), n_words, n_removed and text_kept.

    Removes each word in a run of ``window`` words that a document with a smaller doc_id also holds anywhere; runs
    are judged on the given texts, not on what is left of them. text_kept joins the other words by one space. A
    null text has no words. Rows that repeat a doc_id don't count as earlier than each other. No rows give no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bounds = chunk_bounds(rows, chunk_bytes)
    bits = (len(bounds) + 1).bit_length()
    dealt = rows.withColumn("chunk", _range_of(bounds))

    def hashes(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(Runs(_texts(group), window).hash)
        found = found[np.concatenate(([True], found[1:] != found[:-1]))[: len(found)]]
        shards = (found >> np.uint64(64 - bits)).astype(np.int64)
        shard, start = np.unique(shards, return_index=True)
        return pd.DataFrame({"shard": shard, "chunk": key[0], "hashes": [h.tobytes() for h in np.split(found, start[1:])][: len(shard)]})

    def owners(group: pd.DataFrame) -> pd.DataFrame:
        """Per chunk with a run that later ones hold too: the run's hash and the next chunk with it."""
        group = group.sort_values("chunk")
        parts = [np.frombuffer(b, np.uint64) for b in group["hashes"]]
        found, chunk = np.concatenate(parts), np.repeat(group["chunk"].to_numpy(np.int64), [len(p) for p in parts])
        order = np.argsort(found, kind="stable")
        found, chunk = found[order], chunk[order]
        again = np.flatnonzero(found[1:] == found[:-1]) + 1
        owner = np.concatenate((chunk[:1], chunk[:-1]))
        order = again[np.argsort(owner[again], kind="stable")]
        chunks, start = np.unique(owner[order], return_index=True)
        cut = lambda x: [p.tobytes() for p in np.split(x[order], start[1:])][: len(chunks)]
        return pd.DataFrame({"chunk": chunks, "hashes": cut(found), "wanted_by": cut(chunk.astype(np.int32))})

    def passages(texts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(texts):
            return pd.DataFrame({"chunk": [], "passages": []})
        data = _texts(texts)
        runs = Runs(data, window)
        order = np.argsort(runs.hash, kind="stable")
        at = order[np.searchsorted(runs.hash, np.frombuffer(b"".join(wanted["hashes"]), np.uint64), sorter=order)]
        by = np.frombuffer(b"".join(wanted["wanted_by"]), np.int32)
        order = np.lexsort((at, by))
        chunks, start = np.unique(by[order], return_index=True)
        return pd.DataFrame({"chunk": chunks.astype(np.int64), "passages": [
            b"\n".join(p for _, p in runs.passages(data, part, window)) for part in np.split(at[order], start[1:])]})

    def located(texts: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("doc_id", kind="stable")
        data, ids = _texts(texts), texts["doc_id"].to_numpy()
        runs = Runs(data, window)
        order = np.argsort(runs.hash, kind="stable")
        found, doc = runs.hash[order], ids[runs.text[order]]
        new = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))[: len(found)])
        last = np.append(new[1:], len(found))[: len(new)] - 1
        own = np.sort(order[new[doc[new] < doc[last]]])
        known = [(int(ids[i]), p) for i, p in runs.passages(data, own, window)]
        known += [(SHARED, p) for blob in sent["passages"] for p in blob.split(b"\n")]
        del runs, order, found, doc
        words = [t.split() for t in data]
        gone = PhraseAutomata(known, window).covered(words, ids.tolist())
        kept = [b" ".join([w for w, g in zip(ws, gs.tolist()) if not g]) if gs.any() else b" ".join(ws) for ws, gs in zip(words, gone)]
        return pd.DataFrame({"doc_id": ids, "n_words": [len(w) for w in words], "n_removed": [int(g.sum()) for g in gone],
                             "text_kept": [k.decode("utf-8", "surrogatepass") for k in kept]})

    by_chunk = dealt.groupBy("chunk")
    shared = by_chunk.applyInPandas(hashes, "shard long, chunk long, hashes binary").groupBy("shard").applyInPandas(
        owners, "chunk long, hashes binary, wanted_by binary")
    sent = by_chunk.cogroup(shared.groupBy("chunk")).applyInPandas(passages, "chunk long, passages binary")
    return by_chunk.cogroup(sent.groupBy("chunk")).applyInPandas(
        located, "doc_id long, n_words long, n_removed long, text_kept string")
