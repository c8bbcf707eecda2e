"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character 1- to 3-grams over its letters, weighted by log term frequency and inverse
document frequency and scaled to length one. Each language has a few centroids, found by spherical k-means, and a
text has the language of the centroid with the largest cosine. Texts further from it than nearly all learned texts
are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMS = 4096
CENTROIDS = 4
SAMPLE_ROWS = 4000
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.uint32)
    letters = np.fromiter((c for c in range(0x110000) if chr(c).isalpha()), np.uint32)
    table[letters] = letters
    return table


def gram_counts(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """How often the text has n-grams of each hash; None without a letter. Runs of other characters are one space."""
    codes = letters[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 2:
        return None
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ (one[1:] >> np.uint32(5))) * np.uint32(2246822519)
    three = (two[:-1] ^ (one[2:] >> np.uint32(7))) * np.uint32(3266489917)
    return sum(np.bincount(h >> np.uint32(20), minlength=DIMS) for h in (one, two, three))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _centroids(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from the row nearest to the mean and, each time, the row furthest from those chosen."""
    chosen = [int(np.argmax(rows @ rows.mean(0)))]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(1))))
    centers = rows[chosen]
    for _ in range(rounds):
        nearest = (rows @ centers.T).argmax(1)
        centers = _unit(np.stack([rows[nearest == c].mean(0) if (nearest == c).any() else centers[c]
                                  for c in range(len(centers))]))
    return centers


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray  # of each centroid: the index of its language
    least: np.ndarray  # of each language: the cosine below which a text is not accepted


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from the text and lang of ``labelled``; rows without either are left out.

    Document frequencies cover every row. Centroids are fitted on about ``sample_rows`` rows, shared evenly by the
    languages and chosen by a hash of doc_id, so that the driver holds that many vectors at most. A table without
    labelled text gives a model that knows no language.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(DIMS), np.zeros((0, DIMS)), np.zeros(0, int), np.zeros(0))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, total = _letter_table(), np.zeros(DIMS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if (counts := gram_counts(text, letters)) is not None:
                    total += counts > 0
        yield pd.DataFrame({"gram": np.arange(DIMS), "n": total})

    found = rows.select("text").mapInPandas(frequencies, "gram int, n long").groupBy("gram").sum("n").collect()
    seen = np.zeros(DIMS)
    for gram, n in found:
        seen[gram] = n
    idf = np.log((1 + sum(sizes.values())) / (1 + seen)) + 1

    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, sample_rows / len(languages) / sizes[k])]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _letter_table()
        for batch in batches:
            found = [(lang, doc_id, counts.astype(np.float32).tobytes()) for doc_id, text, lang in batch.itertuples(index=False)
                     if (counts := gram_counts(text, letters)) is not None]
            yield pd.DataFrame(found, columns=["lang", "doc_id", "grams"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    picked = sample.mapInPandas(vectors, f"lang string, doc_id {kind}, grams binary").toPandas()
    picked = picked.sort_values(["lang", "doc_id", "grams"])
    centers, owner, least = [], [], []
    for i, lang in enumerate(languages):
        grams = [np.frombuffer(b, np.float32) for b in picked.loc[picked["lang"] == lang, "grams"]]
        own = _unit(np.log1p(np.stack(grams)) * idf) if grams else np.zeros((1, DIMS))
        centers.append(_centroids(own, centroids))
        owner += [i] * len(centers[-1])
        least.append(0.8 * np.quantile((own @ centers[-1].T).max(1), 0.01))
    return LanguageModel(languages, idf, np.concatenate(centers), np.array(owner), np.array(least))


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, nearest_lang, score (cosine, 0 to 1), accepted and lang.

    lang is nearest_lang where accepted, else ``und``. Texts that are null or have no letter get ``und`` and 0.
    Equal cosines go to the language that sorts first. Only the text decides.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _letter_table()
        for batch in batches:
            nearest, scores, accepted = [], [], []
            for text in batch["text"]:
                counts = gram_counts(text, letters)
                if counts is None or not model.languages:
                    nearest.append(UNKNOWN), scores.append(0.0), accepted.append(False)
                    continue
                cosines = model.centroids @ _unit(np.log1p(counts) * model.idf)
                best = int(cosines.argmax())
                nearest.append(model.languages[model.owner[best]])
                scores.append(float(np.clip(cosines[best], 0, 1)))
                accepted.append(bool(cosines[best] >= model.least[model.owner[best]]))
            out = pd.DataFrame({"doc_id": batch["doc_id"], "nearest_lang": nearest, "score": scores, "accepted": accepted})
            yield out.assign(lang=out["nearest_lang"].where(out["accepted"], UNKNOWN))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        score, f"doc_id {kind}, nearest_lang string, score double, accepted boolean, lang string")
