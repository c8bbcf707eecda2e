"""Generic data-quality operators: attach helper flags, tag failures, split, count, score.

Scale notes. The uniqueness check first reduces the fact to its *repeated keys* in one pass over the key
columns, dealt out by key, and stages that summary as a table in the shared work root, so
Spark knows its size: it broadcasts a small one, which leaves tagging a map-only pass over the fact, and shuffles for a
larger one, where AQE can split a skewed key. Reference checks join
the distinct keys of the parent and let Catalyst pick broadcast or sort-merge by size. Every join is a left
join against distinct keys, so it never multiplies fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.rules import Rule
from shelfwise.schemas import ENGINE
from shelfwise.session import materialize

REASON_SEPARATOR = "; "


def _join_flag(df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str, null_safe: bool) -> DataFrame:
    renamed = keys.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys.columns)])
    renamed = renamed.withColumn(flag, F.lit(True))
    conds = [
        (df[c].eqNullSafe(renamed[f"_k_{i}"]) if null_safe else df[c] == renamed[f"_k_{i}"])
        for i, c in enumerate(on)
    ]
    cond = conds[0]
    for extra in conds[1:]:
        cond = cond & extra
    joined = df.join(renamed, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(renamed[flag], F.lit(False)).alias(flag))


def _absent_from(values: DataFrame, parent: DataFrame, parent_col: str) -> DataFrame:
    parent_keys = parent.select(F.col(parent_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return values.join(parent_keys, "_key", "left_anti")


class KeyIndex:
    """Repeated keys and referenced ids of a fact, gathered in one pass over its key columns.

    One aggregation yields every repeated value of the logical key and, as grouping sets, the distinct values of
    each reference column. The result is staged in the shared work
    root, so Spark knows its size when it chooses between a broadcast (map-only tagging) and a shuffle.
    """

    def __init__(self, df: DataFrame, unique_key: Sequence[str] = (), references: Sequence[str] = ()):
        self.unique_key = list(unique_key)
        self.references = list(references)
        cols = list(dict.fromkeys([*self.unique_key, *self.references]))
        self.columns = cols
        sets = ([self.unique_key] if self.unique_key else []) + [[r] for r in self.references]
        if self.references:
            grouped = df.groupingSets(sets, *cols).agg(
                F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid"))
        else:
            # Few keys repeat, so a task that reads a large file would hold nearly all its keys: deal them out first.
            grouped = df.select(*cols).repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_gid", F.lit(0))
        keep = F.lit(False)
        if self.unique_key:
            keep = keep | ((F.col("_gid") == self._gid(self.unique_key)) & (F.col("_n") > 1))
        for r in self.references:
            keep = keep | ((F.col("_gid") == self._gid([r])) & F.col(r).isNotNull())
        self.summary = materialize(grouped.where(keep), "key_index")

    def _gid(self, kept: Sequence[str]) -> int:
        n = len(self.columns)
        return sum(1 << (n - 1 - i) for i, c in enumerate(self.columns) if c not in kept)

    def duplicate_flag(self, df: DataFrame, flag: str) -> DataFrame:
        """Flag every copy of a repeated key; NULL key parts match each other."""
        keys = self.summary.where(F.col("_gid") == self._gid(self.unique_key)).select(*self.unique_key)
        return _join_flag(df, keys, self.unique_key, flag, True)

    def missing_flag(self, df: DataFrame, column: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
        """Flag rows whose ``column`` is NULL or equals no ``parent_col`` value (exact text)."""
        values = self.summary.where(F.col("_gid") == self._gid([column])).select(F.col(column).alias("_key"))
        missing = _absent_from(values, parent, parent_col)
        flagged = _join_flag(df, missing, [column], flag, False)
        return flagged.withColumn(flag, F.col(flag) | F.col(column).isNull())


def reference_flag(fact: DataFrame, fact_col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """Flag rows whose ``fact_col`` is NULL or equals no ``parent_col`` value (exact text).

    The parent is reduced to its distinct keys and left-joined without a hint: Catalyst broadcasts it when
    its size estimate is under the broadcast threshold (map-only check), and otherwise plans a sort-merge
    join whose skewed partitions AQE splits. Distinct keys mean the join never multiplies fact rows.
    """
    keys = (parent.select(F.col(parent_col).alias("_ref_key")).where(F.col("_ref_key").isNotNull()).distinct()
            .withColumn("_ref_hit", F.lit(True)))
    joined = fact.join(keys, fact[fact_col] == keys["_ref_key"], "left")
    return joined.select(*[fact[c] for c in fact.columns],
                         (F.col(fact_col).isNull() | F.col("_ref_hit").isNull()).alias(flag))


def duplicate_flag(df: DataFrame, key: Sequence[str], flag: str) -> DataFrame:
    """Flag every copy of a repeated key; NULL key parts match each other."""
    return KeyIndex(df, key, ()).duplicate_flag(df, flag)


def failure_reason(rules: Sequence[Rule]) -> Column:
    """Violated rule names in rule order joined by '; ', or the empty text. Only a TRUE predicate counts."""
    # It leaves out nulls, and unlike functions of arrays with a condition it is compiled together with the rest of the plan.
    return F.concat_ws(REASON_SEPARATOR, *[F.when(r.violation, F.lit(r.name)) for r in rules])


def tag_failures(df: DataFrame, rules: Sequence[Rule], output: Sequence[str] | None = None) -> DataFrame:
    """Add ``failure_reason``; keep ``output`` columns (default: all but helper ``_`` columns) around it."""
    tagged = df.withColumn("failure_reason", failure_reason(rules))
    if output is None:
        output = [c for c in df.columns if not c.startswith("_")] + ["failure_reason"]
    return tagged.select(*output)


def split_rows(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lossless, disjoint split: any violation quarantines, whatever its severity."""
    # Spark works out the reason for the condition and again for the column; passing rows need it only once.
    passed = tagged.where(F.col("failure_reason") == "").withColumn("failure_reason", F.lit(""))
    failed = tagged.where(F.col("failure_reason") != "")
    return passed, failed


def rule_catalog(spark: SparkSession, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Small metadata frame: one row per rule with its position and severity."""
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
    ])
    return spark.createDataFrame([(table, i, r.name, r.severity) for i, r in enumerate(rules, 1)], schema)


def rule_failure_counts(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Violating rows per rule in one aggregate over the flagged rows, zero counts included."""
    counts = df.agg(*[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"r{i}")
                      for i, r in enumerate(rules, 1)])
    long = counts.unpivot([], [f"r{i}" for i in range(1, len(rules) + 1)], "rule_key", "failed_row_count")
    catalog = rule_catalog(df.sparkSession, table, rules).withColumn(
        "rule_key", F.concat(F.lit("r"), F.col("rule_order").cast("string")))
    return catalog.join(long, "rule_key", "left").select(
        "table_name", "rule_order", "rule_name", "severity", F.col("failed_row_count").cast("long"))


def rule_counts_from_reasons(tagged: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Violations per rule read back from ``failure_reason`` texts.

    Only failed rows carry names, so this can run over the (small) quarantine instead of the whole fact.
    """
    names = (tagged.where(F.col("failure_reason") != "")
             .select(F.explode(F.split("failure_reason", REASON_SEPARATOR, -1)).alias("rule_name"))
             .groupBy("rule_name").agg(F.count(F.lit(1)).alias("failed_row_count")))
    catalog = rule_catalog(tagged.sparkSession, table, rules)
    return catalog.join(names, "rule_name", "left").select(
        "table_name", "rule_order", "rule_name", "severity",
        F.coalesce(F.col("failed_row_count"), F.lit(0)).cast("long").alias("failed_row_count"))


def rule_results(counts: DataFrame, run_id: str, checked_at: str) -> DataFrame:
    """One result row per rule: PASS when nothing violated it, else FAIL."""
    return counts.select(
        F.lit(run_id).alias("ingest_run_id"),
        "table_name",
        "rule_name",
        F.lit(ENGINE).alias("engine"),
        F.coalesce(F.col("severity"), F.lit("Medium")).alias("severity"),
        F.when(F.col("failed_row_count") > 0, "FAIL").otherwise("PASS").alias("status"),
        F.col("failed_row_count").cast("long").alias("failed_row_count"),
        F.lit(checked_at).alias("checked_at"),
    )


def table_scores(results: DataFrame) -> DataFrame:
    """Per run and table: rules checked, passed and failed, and the unweighted share passed."""
    agg = results.groupBy("ingest_run_id", "table_name", "checked_at").agg(
        F.count(F.lit(1)).alias("total_rules"),
        F.count_if(F.col("status") == "PASS").alias("passed_rules"),
        F.count_if(F.col("status") == "FAIL").alias("failed_rules"),
    )
    return agg.select(
        "ingest_run_id",
        "table_name",
        F.col("total_rules").cast("long"),
        F.col("passed_rules").cast("long"),
        F.col("failed_rules").cast("long"),
        F.coalesce(F.try_divide(F.col("passed_rules").cast("double"), F.col("total_rules").cast("double")),
                   F.lit(0.0)).alias("quality_score"),
        "checked_at",
    )
