"""Exact, near and partial duplicates against plain-Python statements of the same rules, on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfwise.llm.components import connected_components
from shelfwise.llm.exact_dedup import exact_duplicates
from shelfwise.llm.line_dedup import _rarity, drop_similar_lines, line_links, similar_lines
from shelfwise.llm.phrases import chunk_bounds, drop_repeated_phrases
from shelfwise.llm.simhash import fingerprint, near_duplicates, near_pairs_forest

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    edited = [t.replace(" ", "  ", 1) for t in base[:10]] + [t + " more" for t in base[5:20]]
    joined = ["\n".join(rng.sample(base, 3)) for _ in range(20)]
    return base + edited + joined + [None, "", " \t\n", "one", "one", "é ß \x1c x", prose(rng, 30_000)] + base[:5]


def test_exact_duplicates_match_grouping_by_normalised_text(documents, texts):
    groups = {}
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(norm):
        groups.setdefault(t, []).append(i)
    got = {r["doc_id"]: r for r in exact_duplicates(documents(texts), prefix_chars=5, digest_all=True).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(norm):
        own = groups[t]
        assert got[i][1:] == (own[0], len(own), own[0] == i, hashlib.sha256(t.encode()).hexdigest())


def without_repeated_runs(texts, window):
    """Number of words, number removed and the rest of every text, run by run."""
    split, first = [WORDS.findall(t or "") for t in texts], {}
    for i, words in enumerate(split):
        for j in range(len(words) - window + 1):
            first.setdefault(tuple(words[j : j + window]), i)
    for i, words in enumerate(split):
        gone = [False] * len(words)
        for j in range(len(words) - window + 1):
            if first[tuple(words[j : j + window])] < i:
                gone[j : j + window] = [True] * window
        yield len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)


def check_phrases(docs, texts, window, chunk_bytes):
    got = {r["doc_id"]: r[1:] for r in drop_repeated_phrases(docs, window, chunk_bytes).collect()}
    assert [got[i] for i in range(len(texts))] == list(without_repeated_runs(texts, window))


def test_phrases_match_brute_force(documents, texts):
    check_phrases(documents(texts), texts, 13, 20_000)


@pytest.mark.parametrize("window, chunk_bytes", [(13, 8_000_000), (13, 3_000), (6, 3_000)])
def test_phrases_with_few_words_and_common_blocks(documents, window, chunk_bytes):
    rng = random.Random(8)
    common = "a notice that stands in very many texts"
    texts = ["no " * 700, "no " * 12, "no " * 13 + "yes " + "no " * 300] + [
        " ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)] + [
        f"{prose(rng, 6, 4)} {common} {prose(rng, 6, 4)}" for _ in range(150)]
    check_phrases(documents(texts), texts, window, chunk_bytes)


def test_chunks_hold_equal_bytes_where_long_texts_are_neighbours(documents):
    sizes = [10] * 300 + [5_000] * 20 + [0] * 5
    bounds = chunk_bounds(documents(["x" * n for n in sizes]), 10_000)
    held = [sum(part) for part in np.split(sizes, bounds)]
    assert len(held) == 11 and max(held) < 10_000 + 5_000


def test_similar_lines_match_brute_force(documents, texts):
    lines, expected = [], set()
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            words = WORDS.findall(line)
            if words:
                tokens = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
                if any(len(tokens & t) >= 0.8 * len(tokens | t) - 1e-9 for t in lines):
                    expected.add((i, n))
                lines.append(tokens)
    docs = documents(texts)
    assert {tuple(r) for r in similar_lines(docs).collect()} == expected
    cleaned = {r["doc_id"]: r for r in drop_similar_lines(docs).collect()}
    for i, text in enumerate(texts):
        kept = [x for n, x in enumerate((text or "").split("\n")) if (i, n) not in expected]
        assert cleaned[i]["text"] == (None if text is None else "\n".join(kept))


def test_token_order_counts_every_document(spark, documents):
    # Made up: one line of five words, the same in all documents.
    levels = spark.range(1).select(_rarity(documents(["one two three four five"] * 255)).alias("levels")).first().levels
    assert sorted(levels)[-2:] == [0, 32]  # four times the binary logarithm of 256


def test_line_links_match_brute_force(documents):
    rng = random.Random(4)
    base = prose(rng, 60).split()
    near = [" ".join(base[:k] + [f"x{k}"] + base[k + 1 :]) for k in (0, 1, 2, 30, 57, 58, 59)]
    texts = [near[0], "alone here", *near[1:], near[3], near[3] + "\n" + near[4] + "\nsame", "same\nother", None, " ".join(base)]
    lines = []
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if words := WORDS.findall(line):
                lines.append((i, n, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}))
    links = [(a[:2], b[:2]) for a in lines for b in lines if a is not b and len(a[2] & b[2]) >= 0.8 * len(a[2] | b[2]) - 1e-9]
    group = list(range(len(texts)))
    for _ in texts:
        for (a, _), (b, _) in links:
            group[a] = min(group[a], group[b])
    got = {r["doc_id"]: r for r in line_links(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i in range(len(texts)):
        gone = sorted({a[1] for a, b in links if a[0] == i and b < a})
        assert got[i][1:] == (group[i], sum(a[0] == i for a, _ in links), gone, len(gone))


def test_fingerprints_and_components_match_brute_force(spark, documents, texts):
    from xxhash import xxh64_intdigest

    def slow(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert all(fingerprint(t) == slow(t) for t in texts)
    got = {r["doc_id"]: r for r in near_duplicates(documents(texts)).collect()}
    prints = [slow(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == reachable(prints, range(len(texts)))


def reachable(prints, ids):
    smallest = list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return smallest


def test_vantage_point_trees_lose_no_link(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 60, np.uint64)
    prints = list({int(b) ^ sum(1 << int(k) for k in rng.integers(0, 63, n)) for b in base for n in (0, 1, 2, 3, 4, 6)})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    linked = connected_components(near_pairs_forest(nodes, leaf_size=8))
    got = dict(linked.collect())
    assert [got.get(i, i) for i in range(len(prints))] == reachable(prints, range(len(prints)))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 70), (70, 100), (5, 5)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 0 for i in range(51)} | {70: 70, 100: 70}


@pytest.mark.parametrize("operator", [exact_duplicates, drop_repeated_phrases, similar_lines, line_links, drop_similar_lines, near_duplicates])
def test_empty_tables_and_extra_columns(documents, operator):
    docs = documents([(1, "same words here", None, None)] * 2).selectExpr("*", "1 as _length", "'x' as words", "0 as component_id")
    assert operator(docs.limit(0)).count() == 0
    operator(docs).collect()
