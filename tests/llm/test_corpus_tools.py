"""Near vectors, texts for filling in the middle and the Merkle manifest, against plain-Python statements on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.fill_middle import OTHER, WaveletMatrix, fill_in_middle, restored_text
from shelfwise.llm.manifest import merkle_manifest
from shelfwise.llm.vectors import near_vectors

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- vectors -------------------------------------------------------------------------------------------------

def linked_by_brute_force(vectors, cosine=0.9):
    """Number of links and smallest reachable number of every vector."""
    exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = exact @ exact.T >= cosine
    np.fill_diagonal(links, False)
    group = np.arange(len(vectors))
    for _ in range(50):
        group = np.minimum(group, np.where(links, group[None, :], len(vectors)).min(1))
    return links.sum(1), group


def near_and_far(rng, n, size=32):
    """Unrelated vectors, pairs just above the limit, chains of them and one large group."""
    base = rng.normal(size=(n, size))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=(n, size))
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = 0.91 * base + np.sqrt(1 - 0.91**2) * aside
    group = base[0] + 0.02 * rng.normal(size=(300, size))
    return np.vstack((base, near[: n // 2], near[:50] + 0.1 * aside[:50], group, base[:20])).astype(np.float32)


def test_near_vectors_match_brute_force(spark):
    vectors = near_and_far(np.random.default_rng(1), 900)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    links, group = linked_by_brute_force(vectors.astype(float))
    for options in ({}, {"bucket": 400, "block": 150, "recall": 1.0}):  # one table, and several with large keys in blocks
        got = sorted(near_vectors(rows, **options).collect())
        assert len(got) == len(vectors)
        found = np.array([r["n_links"] for r in got])
        assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
        assert np.mean([r["component_id"] == g for r, g in zip(got, group)]) >= 0.98
        assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in got)


def test_odd_vectors_are_linked_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [2.0, 0.0], [1.0, 0.0], None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0], [1.0, 0.0, 0.0], [-1.0, 0.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)] + [(None, [1.0, 0.0]), (10, [-1.0, 0.0])],
                                 "vec_id long, embedding array<double>").withColumns({"node": F.lit(1), "label": F.lit(None)})
    got = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(rows).collect()}
    assert got == {(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), (10, 1, 10, True), (None, 0, None, True)} | {
        (i, 0, i, True) for i in range(3, 10)}
    assert near_vectors(rows.limit(0)).count() == 0 and near_vectors(rows.where("vec_id = 3")).count() == 1


# --- filling in the middle ------------------------------------------------------------------------------------

def test_ranks_count_symbols():
    symbols = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols, 3)
    for end in (0, 1, 63, 64, 65, 500, 999, 1000):
        assert [matrix.rank(s, end) for s in range(8)] == [int((symbols[:end] == s).sum()) for s in range(8)]
    assert WaveletMatrix(symbols[:0], 2).rank(OTHER, 0) == 0


def marked_by_hand(doc_id, text):
    units = UNIT.findall(text)
    h = [int(sha(f"1:{doc_id}")[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    parts = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), parts


def test_middles_match_plain_python(documents):
    rng = random.Random(3)
    texts = ["", None, "a", "7", "é𝒳<P", "<P> taken", "one two", "S><M", "x" * 70_000 + " y"] + [
        "".join(rng.choices("aZ é\n<>PSM𝒳1", k=rng.randrange(200))) for _ in range(300)]
    docs = documents(texts + ["one two"]).withColumns({"n": F.lit(1), "draws": F.lit("x"), "form": F.lit(0)})
    rows = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = (texts + ["one two"])[r["doc_id"]] or ""
        assert r[1:6] == marked_by_hand(r["doc_id"], text) and r["restored"] == text
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert fill_in_middle(documents([(None, "some text", None, None), (1 << 60, "x", None, None)])).select("doc_id").collect()[1][0] == 1 << 60


# --- manifest --------------------------------------------------------------------------------------------------

def leaf(row):
    values = [row.get(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of a tree and, per node, the siblings on its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for way, i in zip(ways, at):
            way.append((runs[i // 8][: i % 8], runs[i // 8][i % 8 + 1 :]))
        at, nodes = [i // 8 for i in at], [sha("".join(run)) for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 4100, "de": 9, None: 8, "é": 1, "": 65}])
def test_manifest_matches_plain_python(spark, sizes):
    rng, rows = random.Random(4), []
    for lang, n in sizes.items():
        ids = rng.sample(range(-100 if lang == "de" else 0, 200_000 if lang else 1 << 40), n)
        rows += [{"doc_id": i, "source": rng.choice(["web", None]), "lang": lang, "n_chars": 3, "text": rng.choice(["Abc", "é x", None, ""])} for i in ids]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("leaf", F.lit(1))
    got = {(r["doc_id"], r["leaf"]): r for r in merkle_manifest(docs, F.lower("text")).collect()}
    assert len(got) == len(rows)
    trees = {lang: sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))}
    tops = {lang: tree([leaf(r) for r in own]) for lang, own in trees.items()}
    root, upper = tree([top for top, _ in tops.values()])
    for (lang, own), above in zip(trees.items(), upper):
        for row, way in zip(own, tops[lang][1]):
            r = got[row["doc_id"], leaf(row)]
            digest = leaf(row | {"text": row["text"] and row["text"].lower()})
            for left, right in way + above:
                digest = sha("".join([*left, digest, *right]))
            proof = sha("".join("".join(left + right) for left, right in way + above))
            assert r[2:] == (tops[lang][0], root, proof, digest, digest == root)
            assert r["verified"] == (row["text"] != "Abc")


def test_manifest_of_repeated_rows_and_missing_values(documents):
    docs = documents([(1, "a", "en", None), (1, "a", "en", None), (1, "b", "en", None), (None, "c", None, None), (2, None, "en", "x")])
    rows = merkle_manifest(docs).collect()
    assert len(rows) == 5 and len({r["root"] for r in rows}) == 1
    first = min(r["leaf"] for r in rows if r["doc_id"] == 1)
    assert all(r["verified"] == (r["doc_id"] == 2 or (r["doc_id"] == 1 and r["leaf"] == first)) for r in rows)
    assert merkle_manifest(docs.limit(0)).count() == 0
