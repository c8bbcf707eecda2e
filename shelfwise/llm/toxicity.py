"""Toxicity by non-negative positive-unlabelled learning over hashed words.

Confirmed toxic texts are the positives; all other text is unlabelled, as it holds toxic texts nobody has marked.
The risk of calling unlabelled text toxic is corrected by the class prior, and its estimate is kept from falling
below zero, where the model would only be learning the sample by heart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMS = 1 << 20
POSITIVE_ROWS = 3000
UNLABELLED_ROWS = 9000
SCREEN = 5
LETTERS = re.compile(r"[^\W\d_]+")


def word_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's lower-cased words."""
    found = set(LETTERS.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in found), np.uint32, len(found)) % DIMS)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        z = self.bias + float(self.weights[word_hashes(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 500,
             rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk of a logistic model by Adam steps over all given texts.

    With P and U the positives and the unlabelled texts and prior the share of positives in U, the risk is
    ``prior * loss(P, toxic) + max(0, loss(U, clean) - prior * loss(P, clean))``. While the second term is
    negative, the step goes up its gradient instead, which undoes the overfitting. Only words whose share of the
    positives is SCREEN standard errors away from that of the unlabelled texts get a weight.
    """
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(DIMS, np.float32), -1.0)
    texts = positive + unlabelled
    in_p, in_u = (np.bincount(np.concatenate(part), minlength=DIMS) for part in (positive, unlabelled))
    share = (in_p + in_u) / len(texts)
    error = np.sqrt(share * (1 - share) * (1 / len(positive) + 1 / len(unlabelled)))
    known = np.flatnonzero((in_p > 1) & (np.abs(in_p / len(positive) - in_u / len(unlabelled)) > SCREEN * error))
    place = np.full(DIMS, -1)
    place[known] = np.arange(len(known))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = place[np.concatenate(texts)]
    row, column = row[column >= 0], column[column >= 0]
    p = np.arange(len(texts)) < len(positive)
    n_p, n_u = p.sum(), (~p).sum()
    w, m, v = (np.zeros(len(known) + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for t in range(1, rounds + 1):
        z = np.bincount(row, w[column], len(texts)) + w[-1]
        s = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.logaddexp(0, z)
        rest = clean[~p].mean() - prior * clean[p].mean()
        slope = np.where(p, -prior * s / n_p, s / n_u)  # of the second term
        slope = slope + np.where(p, prior * (s - 1) / n_p, 0) if rest >= 0 else -slope
        g = np.append(np.bincount(column, slope[row], len(known)), slope.sum()) + decay * np.append(w[:-1], 0) / len(known) ** 0.5
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    weights = np.zeros(DIMS, np.float32)
    weights[known] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, positive_rows: int = POSITIVE_ROWS,
                         unlabelled_rows: int = UNLABELLED_ROWS, prior: float | None = None) -> ToxicityModel:
    """Learn from confirmed toxic texts (``labels.toxic`` is 1) and from ``docs`` as unlabelled text.

    About ``positive_rows`` and ``unlabelled_rows`` texts, chosen by a hash of doc_id, reach the driver as word
    hashes. ``prior`` is the share of toxic texts, by default that among the labelled ones. Labels that are null
    or have no document are left out; without a positive every text scores alike, below one half.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n, toxic = marked.agg(F.count("*"), F.sum("toxic")).first()
    total = docs.count()
    if not toxic or not total:
        return fit_nnpu([], [], 0.5)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    texts = docs.select("doc_id", "text").where("text is not null")
    wanted = marked.where((F.col("toxic") == 1) & (draw < positive_rows / toxic)).select("doc_id")
    positives = texts.join(wanted, "doc_id", "left_semi").withColumn("p", F.lit(True))
    unlabelled = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) / 1_000_000 < unlabelled_rows / total)

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "p": batch["p"],
                                "words": [word_hashes(t).astype(np.uint32).tobytes() for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = positives.unionByName(unlabelled.withColumn("p", F.lit(False)))
    picked = sample.mapInPandas(hashes, f"doc_id {kind}, p boolean, words binary").toPandas()
    picked = picked.sort_values(["p", "doc_id", "words"])
    rows = [np.frombuffer(b, np.uint32) for b in picked["words"]]
    is_p = picked["p"].to_numpy(bool)
    share = prior if prior is not None else min(max(toxic / n, 0.001), 0.9)
    return fit_nnpu([r for r, x in zip(rows, is_p) if x], [r for r, x in zip(rows, is_p) if not x], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs``: doc_id and score (0 to 1). Null and empty texts score as texts without a word."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")
