"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

A 64-bit fingerprint is judged by its two halves: where two fingerprints differ in at most 3 bits, one half differs
in at most 1. Each half has a tree whose levels split the fingerprints by their Hamming distance to a vantage point.
The triangle inequality says which branches can hold a partner: only a fingerprint at the boundary of a level
visits both. The leaves are shards that Spark deals out, and each compares its own fingerprints with all visitors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LEAF_SIZE = 512


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64 majority bits of the XXH64 hashes of the text's word shingles, A-Z in lower case; 0 without a word."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    ones, n = np.zeros(64, np.int64), len(ends)
    for at in range(0, n, 65536):
        some = range(at, min(at + 65536, n))
        hashes = np.array([xxh64_intdigest(joined[starts[i] : ends[i]], SEED) for i in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fingerprint long")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label of each of n nodes: the smallest node that links a[i]-b[i] connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _leaves(halves: np.ndarray, points: np.ndarray, splits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each visit: the row, the leaf, and whether it is the row's own leaf."""
    row, leaf, own = np.arange(len(halves)), np.zeros(len(halves), np.int64), np.ones(len(halves), bool)
    for point, split in zip(points, splits):
        distance = np.bitwise_count(halves ^ point).astype(int)[row]
        side = distance > split
        near = np.where(side, distance - radius <= split, distance + radius > split)
        leaf = np.concatenate((leaf * 2 + side, leaf[near] * 2 + ~side[near]))
        row, own = np.concatenate((row, row[near])), np.concatenate((own, np.zeros(near.sum(), bool)))
    return row, leaf, own


def near_pairs_forest(nodes: DataFrame, max_bits: int = MAX_BITS, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links (a, b) between the ids of ``nodes`` (node, fingerprint; fingerprints distinct).

    Together they connect exactly the nodes that pairs within ``max_bits`` connect. A shard returns a link from
    each node to the smallest one that it reaches there, never all pairs.
    """
    radius = max_bits // 2
    depth = max(0, int(np.ceil(np.log2(max(1, nodes.count() / leaf_size)))))
    points = np.random.default_rng(SEED).integers(0, 1 << 32, (2, depth), np.uint64).astype(np.uint32)
    splits = np.zeros((2, depth), int)
    if depth:
        half = [F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)]
        middle = nodes.agg(*[F.percentile_approx(F.bit_count(half[h].bitwiseXOR(F.lit(int(points[h, i])))), 0.5)
                             for h in (0, 1) for i in range(depth)]).first()
        splits = np.array(middle, int).reshape(2, depth)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for h in (0, 1):
                row, leaf, own = _leaves((whole >> np.uint64(32 * h)).astype(np.uint32), points[h], splits[h], radius)
                yield pd.DataFrame({"leaf": leaf * 2 + h, "node": batch["node"].to_numpy()[row],
                                    "fingerprint": batch["fingerprint"].to_numpy()[row], "own": own})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        prints, own = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), np.flatnonzero(rows["own"])
        label, step = np.arange(len(rows)), max(1, 4_000_000 // len(rows))
        for at in range(0, len(own), step):
            some = own[at : at + step]
            i, j = np.nonzero(np.bitwise_count(prints[some, None] ^ prints[None, :]) <= max_bits)
            far = some[i] != j
            label = local_components(len(rows), np.concatenate((np.arange(len(rows)), some[i[far]])), np.concatenate((label, j[far])))
        node = rows["node"].to_numpy()
        linked = label != np.arange(len(rows))
        return pd.DataFrame({"a": node[linked], "b": node[label[linked]]})

    kind = nodes.schema["node"].dataType.simpleString()
    visits = nodes.select("node", "fingerprint").mapInPandas(visit, f"leaf long, node {kind}, fingerprint long, own boolean")
    return visits.groupBy("leaf").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits (up to 3) are linked, and component_id is the
    smallest doc_id that links reach. Texts without a word, null ones too, have the fingerprint zero and are linked
    like any others. Repeated rows give equal rows; other columns are ignored.
    """
    printed = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    linked = connected_components(near_pairs_forest(nodes, max_bits))
    classes = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return printed.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
