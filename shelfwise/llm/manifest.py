"""A Merkle manifest of a documents table: one digest for all of it, and a proof for every document.

Each language has a tree over its documents in order of doc_id. The place of a document there comes from counting, not
from sorting: bitmaps of the doc_ids, merged over the table and kept as the 64-bit words that aren't empty, get a
directory of how many ids lie before each word, and the bits below an id in its word give the rest. Digests then go into
slots keyed by that place, several levels at a time, so no task holds more than one block of a tree.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

FANOUT = 8
LEVELS_PER_BLOCK = 4
WORD_BITS, DIRECTORY_BITS = 6, 10
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
HEX = 64


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of one document: each field as its number of UTF-8 bytes, a colon and the value, or as ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in fields.values()]
    return F.sha2(F.concat(*parts), 256)


def _hash(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def _levels(nodes: list[str], depth: int) -> list[list[str]]:
    """The joined digests of every run of FANOUT nodes, level by level; the last level is a single digest or more."""
    levels = []
    for _ in range(depth):
        runs = ["".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        levels.append(runs)
        nodes = [_hash(run) for run in runs]
    return [*levels, nodes]


def _depth(width: int) -> int:
    """Levels of a tree over ``width`` nodes, as far as one block goes."""
    depth = 0
    while width > 1 and depth < LEVELS_PER_BLOCK:
        width, depth = -(-width // FANOUT), depth + 1
    return depth


def _way(levels: list[list[str]], index: int) -> list[str]:
    """For each level, the joined digests left and right of the way from node ``index`` upwards."""
    way = []
    for runs in levels[:-1]:
        run, slot = runs[index // FANOUT], index % FANOUT * HEX
        way += [run[:slot], run[slot + HEX :]]
        index //= FANOUT
    return way


def document_places(docs: DataFrame) -> DataFrame:
    """Per tree and word of 64 doc_ids: the ids' bitmap ``bits``, how many ids of the tree lie ``before``, and its ``width``.

    ``docs`` has the columns tree and doc_id. Words are summed up in groups of groups, as many levels as the range of
    doc_ids needs, so that no task adds up a whole tree.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("doc_id").bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int"))
    level = materialize(docs.groupBy("tree", F.shiftright("doc_id", WORD_BITS).alias("at")).agg(F.bit_or(bit).alias("bits")).withColumn(
        "ids", F.bit_count("bits").cast("long")), "id-bitmaps")
    levels = [level]
    low, high = level.agg(F.min("at"), F.max("at")).first()
    while low is not None and low != high:
        level = materialize(level.groupBy("tree", F.shiftright("at", DIRECTORY_BITS).alias("at")).agg(F.sum("ids").alias("ids")), "id-directory")
        levels.append(level)
        low, high = low >> DIRECTORY_BITS, high >> DIRECTORY_BITS
        if (low, high) == (-1, 0):  # negative ids never meet the others by shifting
            break
    top = levels.pop()
    whole = Window.partitionBy("tree")
    before = F.sum("ids").over(whole.orderBy("at")) - F.col("ids")
    top = top.withColumns({"before": before, "width": F.sum("ids").over(whole)})
    for level in reversed(levels):
        within = F.sum("ids").over(Window.partitionBy("tree", F.shiftright("at", DIRECTORY_BITS)).orderBy("at")) - F.col("ids")
        above = top.select("tree", F.col("at").alias("group"), F.col("before").alias("offset"), "width")
        top = level.withColumns({"before": within, "group": F.shiftright("at", DIRECTORY_BITS)}).join(above, ["tree", "group"]).withColumn(
            "before", F.col("before") + F.col("offset")).drop("group", "offset")
    return top


def merkle_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``leaf`` digests the document's FIELDS. The leaves of a language ascend by doc_id; FANOUT consecutive nodes are
    hashed into one until a single one, the subroot, is left. Subroots in order of language, null first, give the root in
    the same way. A document's proof is made of the other nodes of its run on each level up to the root;
    ``proof_sha256`` digests them. ``received`` is the text to verify (by default the given one): ``folded_root`` comes
    from its leaf and the proof, and ``verified`` says whether that is the root.

    Rows that repeat a language and doc_id share one place, held by their smallest leaf, so other contents fail there.
    Rows without a doc_id aren't listed: their proof is null and they aren't verified. An absent column of FIELDS counts
    as null, further ones are ignored, and an empty table gives no rows.
    """
    fields = {c: F.col(c) if c in docs.columns else F.lit(None) for c in FIELDS}
    leaf = leaf_digest(fields)
    shown = leaf if received is None else F.when(received.eqNullSafe(F.col("text")), leaf).otherwise(leaf_digest(fields | {"text": received}))
    leaves = materialize(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), fields["lang"].cast("string")), F.lit("")).alias("tree"),
        leaf.alias("leaf"), shown.alias("shown")), "leaves")
    listed = leaves.where("doc_id IS NOT NULL")
    places = document_places(listed.select("tree", F.col("doc_id").cast("long").alias("doc_id")))
    number, low_bits = F.col("doc_id").cast("long"), F.lit((1 << WORD_BITS) - 1)
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), number.bitwiseAND(low_bits).cast("int")))
    size = FANOUT ** LEVELS_PER_BLOCK
    index = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below))
    placed = materialize(listed.withColumn("at", F.shiftright(number, WORD_BITS)).join(places, ["tree", "at"]).select(
        "doc_id", "leaf", "shown", "tree", "width", (index % size).cast("int").alias("slot"), F.floor(index / size).alias("block")), "placed-leaves")

    def slots(rows: pd.DataFrame) -> list[str]:
        return rows.groupby("slot")["leaf"].min().sort_index().tolist()

    def reduced(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        width = int(rows["width"].iat[0])
        top = _levels(slots(rows), _depth(width))[-1][0]
        return pd.DataFrame({"tree": [group[0]], "width": [-(-width // size)], "slot": [group[1] % size], "block": [group[1] // size], "leaf": [top]})

    stages, schema = [placed], "tree string, width long, slot int, block long, leaf string"
    while not stages[-1].where("width > 1").isEmpty() or len(stages) == 1:
        stages.append(materialize(stages[-1].groupBy("tree", "block").applyInPandas(reduced, schema), "tree-blocks"))

    # One digest per language is all that meets in one place.
    subroots = dict(sorted(stages[-1].select("tree", "leaf").collect(), key=lambda r: r[0].encode()))
    levels, depth = [list(subroots.values())], len(subroots)
    while depth > 1:
        runs = ["".join(levels[-1][i : i + FANOUT]) for i in range(0, depth, FANOUT)]
        levels[-1:] = [runs, [_hash(run) for run in runs]]
        depth = len(runs)
    root = levels[-1][0] if subroots else ""
    ways = docs.sparkSession.createDataFrame(
        [(tree, 0, subroot, _way(levels, i)) for i, (tree, subroot) in enumerate(subroots.items())],
        "tree string, block long, subroot string, way array<string>")

    def lower(group: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        """The ways up from the nodes of a block, each of which is a block of the stage below."""
        levels = _levels(slots(rows), _depth(int(rows["width"].iat[0])))
        rest = list(above["way"].iat[0])
        return pd.DataFrame({"tree": rows["tree"], "block": rows["block"] * size + rows["slot"],
                             "subroot": above["subroot"].iat[0], "way": [_way(levels, i) + rest for i in rows["slot"]]})

    def proved(group: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        levels = _levels(slots(rows), _depth(int(rows["width"].iat[0])))
        rest = list(above["way"].iat[0])
        proofs, folded = [], []
        for slot, digest in zip(rows["slot"].tolist(), rows["shown"]):
            way = _way(levels, slot) + rest
            for left, right in zip(way[::2], way[1::2]):
                digest = _hash(left + digest + right)
            proofs.append(_hash("".join(way)))
            folded.append(digest)
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": above["subroot"].iat[0],
                             "proof_sha256": proofs, "folded_root": folded})

    for stage in reversed(stages[1:-1]):
        ways = materialize(stage.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInPandas(
            lower, "tree string, block long, subroot string, way array<string>"), "ways-up")
    kind = docs.schema["doc_id"].dataType.simpleString()
    proofs = placed.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInPandas(
        proved, f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    unlisted = leaves.where("doc_id IS NULL").select("doc_id", "leaf")
    return proofs.unionByName(unlisted, allowMissingColumns=True).select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
