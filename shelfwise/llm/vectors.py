"""Near-duplicate vectors by binary codes, learned with iterative quantisation.

Rotations are learned on a bounded sample so that the signs of a rotated vector say as much as possible about it. Slices
of the resulting code are the keys of several tables, and near vectors share a key in at least one of them. Vectors that
meet there within a few bits are the only ones to travel again, with all their numbers, for the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.simhash import local_components
from shelfwise.session import materialize

COSINE = 0.9
RECALL = 0.98
SAMPLE_VECTORS = 10_000
BUCKET_VECTORS = 2048
BLOCK_VECTORS = 8192
STRIP = 512
LEAST_BITS = 128
ROTATIONS = 64
SEED = 42


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors, none of them zero, at length 1 in double precision."""
    vectors = np.asarray(vectors, float)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class BinaryCodes:
    """Sign codes of learned rotations, and how to cut them into ``tables`` keys of ``key_bits`` bits.

    Rotations are added until pairs with exactly the given cosine, made from the sample, share a key as often as
    ``recall`` asks for. ``reach`` is the number of bits in which nearly none of these pairs differ more.
    """

    def __init__(self, sample: np.ndarray, key_bits: int, cosine: float = COSINE, recall: float = RECALL):
        rng, self.key_bits = np.random.default_rng(SEED), key_bits
        aside = rng.permutation(sample) + 0.01 * rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partner = cosine * sample + np.sqrt(1 - cosine * cosine) * aside
        axes = np.linalg.eigh(sample.T @ sample)[1]
        self.planes = np.zeros((sample.shape[1], 0))
        while True:
            self.planes = np.hstack((self.planes, axes @ self._rotation(sample @ axes, rng)))
            ours, theirs = sample @ self.planes > 0, partner @ self.planes > 0
            self.tables = self.planes.shape[1] // key_bits if key_bits else 1
            met = np.cumsum((self.keys(ours) == self.keys(theirs)), axis=1) > 0
            enough = np.flatnonzero(met.mean(0) >= recall)
            if self.planes.shape[1] >= LEAST_BITS and (len(enough) or self.planes.shape[1] >= ROTATIONS * len(axes)):
                break
        self.tables = int(enough[0]) + 1 if len(enough) else self.tables
        self.reach = int(np.quantile((ours != theirs).sum(1), 0.999))

    @staticmethod
    def _rotation(data: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """The rotation, found in turns with the codes, that brings the data closest to corners of a cube."""
        rotation = np.linalg.qr(rng.normal(size=(data.shape[1], data.shape[1])))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(data.T @ np.where(data @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        return rotation

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """One key per row and table."""
        used = bits[:, : self.tables * self.key_bits].reshape(len(bits), self.tables, self.key_bits)
        return (used << np.arange(self.key_bits)).sum(2, dtype=np.int64)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys, and codes packed into 64-bit words."""
        bits = vectors @ self.planes > 0
        whole = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
        return self.keys(bits), np.packbits(whole, axis=1).view(np.uint64)


def _comparable(vector: Column) -> Column:
    """Whether all components are finite numbers and one of them isn't zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _met(nodes: DataFrame, block: int) -> DataFrame:
    """Deal nodes out so that any two with an equal key in one place of ``keys`` meet in exactly one group per place.

    Groups are (place, key, low, high). Keys with more than ``block`` nodes are cut into blocks, and each pair of blocks
    is a group of its own, so none holds more than about twice that number.
    """
    posted = nodes.select("*", F.posexplode("keys").alias("place", "key"))
    large = posted.groupBy("place", "key").count().where(F.col("count") > block).select(
        "place", "key", F.ceil(F.col("count") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    dealt = posted.join(large, ["place", "key"], "left").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).repartition(
        "place", "key", "low", "high").groupBy("place", "key", "low", "high")


def _strips(group: tuple, rows: pd.DataFrame, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the lower block in strips, rows of the higher one, and which of them differ in few enough bits."""
    codes = np.frombuffer(b"".join(rows["code"]), np.uint64).reshape(len(rows), -1)
    own, node = rows["own"].to_numpy(), rows["node"].to_numpy()
    left, right = np.flatnonzero(own == group[2]), np.flatnonzero(own == group[3])
    for at in range(0, len(left), STRIP):
        some = left[at : at + STRIP]
        apart = sum(np.bitwise_count(codes[some, None, w] ^ codes[None, right, w]).astype(np.int16) for w in range(codes.shape[1]))
        yield some, right, (apart <= reach) & (node[some, None] != node[None, right])


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, sample_vectors: int = SAMPLE_VECTORS,
                 bucket: int = BUCKET_VECTORS, block: int = BLOCK_VECTORS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors are linked when their cosine, in double precision, is at least ``cosine``; about ``recall`` of the pairs just
    at that limit are found, and nearly all closer ones. n_links counts linked rows, component_id is the smallest vec_id
    that links reach, and kept says whether that is the row's own. Equal vectors are linked, and so are repeated rows.
    Vectors that are null, empty or zero, hold a null, NaN or infinite number, have no vec_id, or have another length
    than most, are linked with nothing. Only the rotations are learned from a sample, of ``sample_vectors`` vectors.
    Other columns are ignored, and an empty table gives no rows.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & _comparable(F.col("vector")))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    same = F.md5(F.col("vector").cast("string").cast("binary"))
    usable = usable.where(F.size("vector") == length["n"]).withColumn("same", same)
    nodes = materialize(usable.groupBy("same").agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "distinct-vectors")

    sample = nodes.select("vector").orderBy(F.xxhash64("node")).limit(sample_vectors).toPandas()["vector"]
    key_bits = max(0, int(np.ceil(np.log2(nodes.count() / bucket))))
    codes = BinaryCodes(unit(np.stack(sample)), key_bits, cosine, recall)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys, code = codes.encode(unit(np.stack(batch["vector"])))
                yield pd.DataFrame({"node": batch["node"], "keys": list(keys), "code": [c.tobytes() for c in code]})

    def meeting(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(rows), bool)
        for some, right, close in _strips(group, rows, codes.reach):
            found[some] |= close.any(1)
            found[right] |= close.any(0)
        return rows.loc[found, ["node"]]

    def linked(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        exact, keys = unit(np.stack(rows["vector"])), np.stack(rows["keys"])[:, : group[0]]
        copies, links, label = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        for some, right, close in _strips(group, rows, codes.reach):
            some, right, close = some[close.any(1)], right[close.any(0)], close[close.any(1)][:, close.any(0)]
            close &= exact[some] @ exact[right].T >= cosine
            i, j = np.nonzero(close)
            label = local_components(len(rows), np.concatenate((np.arange(len(rows)), some[i])), np.concatenate((label, right[j])))
            for place in range(group[0]):  # a pair counts where it meets first
                close &= keys[some, None, place] != keys[None, right, place]
            links[some] += close @ copies[right]
            if group[2] != group[3]:
                links[right] += close.T @ copies[some]
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": links, "reached": node[label]})[(links > 0) | (label != np.arange(len(rows)))]

    coded = materialize(nodes.select("node", "vector").mapInPandas(encode, "node long, keys array<long>, code binary"), "vector-codes")
    close = materialize(_met(coded, block).applyInPandas(meeting, "node long").distinct(), "vectors-with-neighbours")
    exact = coded.join(close, "node").join(nodes.select("node", "copies", "vector"), "node")
    found = materialize(_met(exact, block).applyInPandas(linked, "node long, links long, reached long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    classes = nodes.select("same", "node", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        components, "node", "left").select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                                           F.coalesce("component", "node").alias("component"))
    given = rows.select("vec_id", F.when(F.col("vec_id").isNotNull() & _comparable(F.col("vector")), same).alias("same"))
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return given.join(classes, "same", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
