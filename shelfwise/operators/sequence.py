"""Gap-free numbering and seeded ordering without pulling rows into one task.

``assign_sequence_ids`` numbers rows 1..n in a sort order the way a global ``row_number`` would, but in
parallel and with one shuffle: rows are range-partitioned on the sort key (balanced even when a leading key is
hot) and sorted inside each partition, where ``monotonically_increasing_id`` records the partition and the
row's position in it. That layout is staged once, so counts and positions come from the same partitions;
per-partition counts become offsets in a tiny table, and a row's id is its partition offset plus its position.

``seeded_rank_key`` gives every key a reproducible pseudo-random position that depends only on a seed and the
key's values: the first 8 hex digits of an MD5 digest read as an integer, ties broken by the key itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

# monotonically_increasing_id keeps the partition id in the upper 31 bits and the row position in the lower 33.
_POSITION_MASK = (1 << 33) - 1


def seeded_hash(seed: int, columns: Sequence[str | Column]) -> Column:
    cols = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000"))
            for c in columns]
    digest = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def assign_sequence_ids(df: DataFrame, order: Sequence[str], id_col: str = "seq",
                        partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1-based position of each row in ``order`` (which should be unique per row)."""
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    staged = materialize(ranged.withColumn("__seq_mid", F.monotonically_increasing_id()), "sequence")
    located = staged.withColumns({
        "__seq_pid": F.shiftright(F.col("__seq_mid"), 33),
        "__seq_pos": F.col("__seq_mid").bitwiseAND(F.lit(_POSITION_MASK)),
    })
    counts = located.groupBy("__seq_pid").agg(F.count(F.lit(1)).alias("__seq_n"))
    # One row per partition, so this window without a partition key orders at most n_parts rows.
    offsets = counts.select(
        "__seq_pid",
        F.coalesce(F.sum("__seq_n").over(Window.orderBy("__seq_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__seq_offset"),
    )
    joined = located.join(F.broadcast(offsets), "__seq_pid")
    return joined.withColumn(id_col, (F.col("__seq_offset") + F.col("__seq_pos") + 1).cast("long")).drop(
        "__seq_pid", "__seq_pos", "__seq_offset", "__seq_mid")


# A seeded hash has 32 bits; rows are counted by the upper 16.
_PREFIX_SHIFT = 16


def hash_prefix(column: str) -> Column:
    return F.shiftright(F.col(column), _PREFIX_SHIFT)


def locate_position(df: DataFrame, hash_column: str, position: int) -> tuple[int, int]:
    """In order of a seeded hash, the prefix of row number ``position`` and how many rows lie before that prefix.

    At most 65,536 counts reach the driver, so a cut-off is found without sorting the rows.
    """
    before = 0
    for prefix, n in df.groupBy(hash_prefix(hash_column).alias("prefix")).count().orderBy("prefix").collect():
        if before + n >= position:
            return prefix, before
        before += n
    return 1 << _PREFIX_SHIFT, before


def first_by_hash(df: DataFrame, seed: int, key: Sequence[str], take: int) -> DataFrame:
    """The first ``take`` rows in the seeded order of ``key``; only rows with the prefix of the last one are sorted."""
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    prefix, before = locate_position(hashed, "_h", take)
    edge = assign_sequence_ids(hashed.where(hash_prefix("_h") == prefix), ["_h", *key], "_pos")
    return hashed.where(hash_prefix("_h") < prefix).unionByName(edge.where(F.col("_pos") <= take - before).drop("_pos")).drop("_h")


def format_sequence_id(seq: Column, prefix: str, width: int) -> Column:
    """``PO00000001`` style ids; ``format_string`` widens rather than truncates numbers past ``width``."""
    return F.format_string(f"{prefix}%0{width}d", seq)
