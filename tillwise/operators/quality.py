"""Data-quality checks as single-pass aggregates.

Every check over one table is one ``agg`` with a ``count_if`` per rule, so a
table is scanned once however many rules it carries; the per-rule counts are
then unpivoted into report rows.  Results are tiny (one row per rule).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _unpivot_counts(agg_row: DataFrame, labels: list[tuple]) -> DataFrame:
    """Turn a one-row aggregate with columns _0.._n into one row per label."""
    n = len(labels)
    label_cols = len(labels[0])
    parts = []
    for i, lab in enumerate(labels):
        parts.append(", ".join(f"'{v}'" for v in lab) + f", `_{i}`")
    expr = f"stack({n}, {', '.join(parts)})"
    names = [f"l{j}" for j in range(label_cols)] + ["failures"]
    return agg_row.selectExpr(f"{expr} as ({', '.join(names)})")


def rule_counts(df: DataFrame, rules: Sequence[tuple[tuple, Column]]) -> DataFrame:
    """Count rows failing each rule in one pass.

    ``rules`` is a list of (labels, failing-condition); the output has one
    row per rule with the labels as columns l0, l1, ... and ``failures``.
    A NULL condition does not count as a failure.
    """
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}")
            for i, (_, cond) in enumerate(rules)]
    return _unpivot_counts(df.agg(*aggs), [labels for labels, _ in rules])


def not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    out = rule_counts(df, [((table, c, "not_null"), F.col(c).isNull()) for c in cols])
    return out.toDF("table_name", "column_name", "rule", "failures")


def accepted_values(df: DataFrame, table: str, col: str,
                    values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case-sensitive)."""
    bad = F.col(col).isNotNull() & ~F.col(col).isin(*values)
    out = rule_counts(df, [((table, col, "accepted_values"), bad)])
    return out.toDF("table_name", "column_name", "rule", "failures")


def value_ranges(df: DataFrame, table: str,
                 bounds: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Values outside inclusive [lo, hi]; NULL passes."""
    rules = [((table, c), F.col(c).isNotNull() & ~F.col(c).between(lo, hi))
             for c, lo, hi in bounds]
    out = rule_counts(df, rules).toDF("table_name", "column_name", "failures")
    spark = df.sparkSession
    lims = spark.createDataFrame([(table, c, float(lo), float(hi)) for c, lo, hi in bounds],
                                 "table_name string, column_name string, lo double, hi double")
    return (out.join(F.broadcast(lims), ["table_name", "column_name"])
            .select("table_name", "column_name", "lo", "hi", "failures"))


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Number of distinct key values carried by more than one row.

    The count per key is a combining aggregate, so a hot key is reduced on
    the map side before the shuffle.
    """
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.col("failures"))


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str],
            relation: str, broadcast_parent: bool = False) -> DataFrame:
    """Distinct child keys with no parent row (NULL keys never match)."""
    c = child.select(*keys).distinct()
    p = parent.select(*keys).distinct()
    if broadcast_parent:
        p = F.broadcast(p)
    missing = c.join(p, list(keys), "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphans")).select(
        F.lit(relation).alias("relation"), "orphans")


def freshness(spark: SparkSession, source: str, newest: DataFrame, now,
              warn_hours: float, error_hours: float) -> DataFrame:
    """pass / warn / error from the age of the newest timestamp.

    ``newest`` is a one-row DataFrame with column ``newest``.
    """
    now_c = F.lit(now).cast("timestamp_ntz")
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), now_c) / F.lit(3.6e9)
    return newest.select(
        F.lit(source).alias("source"), F.col("newest"),
        age.alias("age_hours")).select(
        "source", "newest", "age_hours",
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass").alias("status"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
