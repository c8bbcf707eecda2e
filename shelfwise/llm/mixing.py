"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate of at most ``max_copies``, the one closest in entropy to taking it once that meets its
source's target of words. The convex dual has one multiplier per source, found by Newton steps whose sums Spark
computes; a document's rate is then tilted exponentially by its size. Rates become whole copies by a draw that is
fixed by doc_id, with a cut-off per source that makes the copies' words meet the target.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelfwise.llm.text import set_aside, word_count
from shelfwise.session import materialize

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
BINS = 4096
NEWTON_ROUNDS = 60
TOLERANCE = 1e-4
MAX_SOURCES_BROADCAST = 100_000


def weighted_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                     max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Share the sum of ``sizes`` by weights, which repeat over the sources by code point, null last.

    No source gets more than ``max_copies`` times its size; what is over goes to the others by their weights.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        open_sources = [s for s in order if s not in full]
        rest, share = sum(sizes.values()) - sum(full.values()), sum(weight[s] for s in open_sources)
        over = [s for s in open_sources if rest * weight[s] / share > max_copies * sizes[s]]
        if not over:
            return full | {s: rest * weight[s] / share for s in open_sources}
        full |= {s: float(max_copies * sizes[s]) for s in over}


def _rate(tilt: Column, max_copies: int) -> Column:
    """1 at tilt 0, towards 0 below and ``max_copies`` above."""
    return F.lit(float(max_copies)) / (1 + (max_copies - 1) * F.exp(-tilt))


def _by_source(df: DataFrame, values: dict[str | None, tuple], names: list[str]) -> DataFrame:
    """``df`` with columns of one value per source."""
    schema = T.StructType([T.StructField("_of", T.StringType())] + [T.StructField(n, T.DoubleType()) for n in names])
    small = df.sparkSession.createDataFrame([(s, *map(float, v)) for s, v in values.items()], schema)
    if len(values) <= MAX_SOURCES_BROADCAST:
        small = F.broadcast(small)
    return df.join(small, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")


def _multipliers(sizes: DataFrame, targets: dict, totals: dict, means: dict, max_copies: int) -> dict[str | None, float]:
    """Per source, the tilt at which its documents' rates times sizes add up to the target.

    ``sizes`` counts the documents of each source and size. A Newton step that leaves the interval known to hold
    the solution is replaced by its middle, and none goes further than twice the last place. Terms are summed as
    whole 1024ths, so the order of rows changes nothing.
    """
    at = {s: 0.0 for s in targets if 0 < targets[s] < max_copies * totals[s]}
    low, high = {s: -np.inf for s in at}, {s: np.inf for s in at}
    done: dict[str | None, float] = {}
    for _ in range(NEWTON_ROUNDS):
        if not at:
            break
        x = F.col("size") / F.col("_mean")
        rate = _rate(F.col("_tilt") * x, max_copies)
        exact = lambda c: F.sum(F.round(c * F.col("n") * F.col("size") * 1024).cast("long"))
        sums = _by_source(sizes, {s: (at[s], means[s]) for s in at}, ["_tilt", "_mean"]).groupBy("source").agg(
            exact(rate).alias("f"), exact(rate * (1 - rate / max_copies) * x).alias("slope")).collect()
        for s, f, slope in sums:
            gap = f / 1024 - targets[s]
            if abs(gap) <= TOLERANCE * targets[s] + 0.5:
                done[s] = at.pop(s)
                continue
            low[s], high[s] = (low[s], at[s]) if gap > 0 else (at[s], high[s])
            reach = 2 * abs(at[s]) + 2
            step = at[s] + float(np.clip(-gap * 1024 / slope if slope > 0 else -np.sign(gap) * reach, -reach, reach))
            at[s] = step if low[s] < step < high[s] else (low[s] + high[s]) / 2
    return done | at


def mix_sources(docs: DataFrame, targets: Callable[[dict[str | None, int]], dict[str | None, float]] = weighted_targets,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with size (words), source_size, target (of its source, in words) and copies (0 to ``max_copies``).

    ``targets`` turns the sources' sizes, one number per source, into their targets. Null texts have size 0 and
    such documents are taken once. A null source is a source of its own. Repeated rows get equal copies. Columns
    of ``docs`` with the name of an added one are replaced; an empty table stays empty. Reruns agree.
    """
    added = ["size", "source_size", "target", "copies"]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 40)) / float(1 << 40)
    df, given = set_aside(docs, ["doc_id", "source", "text"], added)
    measured = df.withColumns({"size": word_count(F.col("text")), "_draw": draw})
    narrow = materialize(measured.select("source", "size", "_draw"), "document-sizes")
    sizes = materialize(narrow.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    stats = {r["source"]: r for r in narrow.groupBy("source").agg(
        F.sum("size").alias("total"), F.count_if(F.col("size") > 0).alias("n")).collect()}
    totals = {s: r["total"] for s, r in stats.items()}
    means = {s: r["total"] / max(r["n"], 1) for s, r in stats.items()}
    wanted = targets(totals) if any(totals.values()) else {s: 0.0 for s in totals}
    tilts = _multipliers(sizes, wanted, totals, means, max_copies)
    tilts = {s: tilts.get(s, 1e9 if wanted[s] > 0 else -1e9) for s in totals}
    known = {s: (totals[s], wanted[s], tilts[s], max(means[s], 1.0)) for s in totals}
    names = ["source_size", "target", "_tilt", "_mean"]

    def rated(df: DataFrame) -> DataFrame:
        """Whole copies and the place, in BINS * BINS steps, at which a document's last copy is added."""
        rate = _rate(F.col("_tilt") * F.col("size") / F.col("_mean"), max_copies)
        df = _by_source(df, known, names).withColumn("_rate", rate)
        df = df.withColumn("_whole", F.least(F.floor("_rate"), F.lit(max_copies - 1)))
        place = (F.col("_draw") - (F.col("_rate") - F.col("_whole")) + 1) / 2
        return df.withColumn("_place", F.least(F.floor(place * BINS * BINS), F.lit(BINS * BINS - 1)).cast("long"))

    def cut(df: DataFrame, place: Column, room: dict) -> dict[str | None, tuple[int, float, int]]:
        """Per source, the first bin that no longer fits into its room, the room before it and the bin's size."""
        bins = df.groupBy("source", place.alias("bin")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("bin")) - F.col("size")
        fits = _by_source(bins.withColumn("before", before), {s: (r,) for s, r in room.items()}, ["_room"])
        last = fits.where("before + size > _room").groupBy("source").agg(F.min_by(F.struct("bin", "before", "size"), "bin").alias("x"))
        found = {s: (x["bin"], room[s] - x["before"], x["size"]) for s, x in last.collect()}
        return {s: found.get(s, (BINS, 0.0, 0)) for s in room}

    drawn = rated(narrow).where("size > 0")
    whole = dict(drawn.groupBy("source").agg(F.sum(F.col("_whole") * F.col("size"))).collect())
    coarse = cut(drawn, F.floor(F.col("_place") / BINS), {s: wanted[s] - whole.get(s, 0) for s in totals})
    inside = _by_source(drawn, {s: (b,) for s, (b, _, _) in coarse.items()}, ["_bin"]).where(F.floor(F.col("_place") / BINS) == F.col("_bin"))
    fine = cut(inside, F.col("_place") % BINS, {s: room for s, (_, room, _) in coarse.items()})
    # What does not fit is still taken where that lands nearer to the target.
    ends = {s: (coarse[s][0] * BINS + at + (size < 2 * room),) for s, (at, room, size) in fine.items()}
    out = _by_source(rated(measured), ends, ["_end"])
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("_whole") + (F.col("_place") < F.col("_end")).cast("long"))
    return out.select(*given, "size", F.col("source_size").cast("long").alias("source_size"),
                      "target", copies.cast("long").alias("copies"))
