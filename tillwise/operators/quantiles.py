"""Quantiles per group: exact without collecting a group, and approximate.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which fails when one group holds a large share of the data.
``exact_quantiles`` instead

1. counts the rows of every (group, value), so equal values shrink to one row
   before anything is shuffled;
2. range-partitions these counts on (group, value), which spreads a hot group
   over many partitions, and stores them with their partition's number;
3. adds the counts up per partition and group -- a small table -- and turns
   them into each group's offset in every partition;
4. derives the 0-based ranks that every value covers, keeps only the values
   that a requested quantile needs, and interpolates.

``approx_quantiles`` wraps ``percentile_approx``: each result is an actual
value whose rank is within ``n / accuracy`` of the exact one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import materialize


def _counted_blocks(df: DataFrame, groups: Sequence[str], value: str,
                    num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Steps 1 to 3: counts per (group, value), sorted over partitions, and
    every partition's offset and size per group."""
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")) \
        .filter(F.col("_v").isNotNull())
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(
        vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
        .repartitionByRange(parts, *groups, "_v")
        .withColumn("_pid", F.spark_partition_id()), "value-counts")

    blocks = counts.groupBy("_pid", *groups).agg(
        F.sum("_cnt").alias("_cnt"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    gw = Window.partitionBy(*groups).orderBy("_pid")
    return counts, blocks.select(
        "*",
        F.coalesce(F.sum("_cnt").over(gw.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*groups)).alias("n"))


def _located(counts: DataFrame, blocks: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Counted values with ``_end``, the group's rows up to and with the value."""
    # blocks has at most partitions + groups rows.  Adaptive execution
    # broadcasts it from its measured size.
    within = Window.partitionBy("_pid", *groups).orderBy("_v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_upto", F.sum("_cnt").over(within)) \
        .join(blocks.select("_pid", *groups, "_offset", "n"), ["_pid", *groups]) \
        .withColumn("_end", F.col("_offset") + F.col("_upto"))


def cumulative_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Every distinct non-null value of each group with its rows (``rows``), the
    rows up to and including it (``rows_upto``) and the group's size (``n``)."""
    counts, blocks = _counted_blocks(df, list(groups), value)
    return _located(counts, blocks, list(groups)).select(
        *groups, F.col("_v").alias(value), F.col("_cnt").alias("rows"),
        F.col("_end").alias("rows_upto"), "n")


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    qs: Sequence[float], names: Sequence[str],
                    num_partitions: int | None = None) -> DataFrame:
    """Linear-interpolation quantiles (position q * (n - 1), 0-based) per group.

    Returns groups, ``n``, ``min``, ``max`` and one column per quantile name,
    for every group with at least one non-null value.
    """
    groups = list(groups)
    counts, blocks = _counted_blocks(df, groups, value, num_partitions)

    stats = blocks.groupBy(*groups).agg(
        F.first("n").alias("n"), F.min("_min").alias("min"), F.max("_max").alias("max"))

    # Ranks needed: floor(q (n-1)) and the next one, per quantile.
    targets = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        lo = F.floor(pos).cast("bigint")
        targets.append(F.struct(F.lit(i).alias("qi"), lo.alias("lo"),
                                (pos - lo).alias("frac")))
    wanted = stats.select(*groups, "n", F.explode(F.array(*targets)).alias("t")) \
        .select(*groups, "t.qi", "t.lo", "t.frac", "n")
    ranks = wanted.groupBy(*groups).agg(F.array_distinct(F.flatten(F.collect_list(F.array(
        F.col("lo"), F.least(F.col("lo") + 1, F.col("n") - 1))))).alias("_ranks"))

    located = _located(counts, blocks, groups).drop("n")
    picked = located.join(ranks, groups).select(*groups, "_v", F.explode(F.filter(
        "_ranks", lambda r: (r < F.col("_end")) & (r >= F.col("_end") - F.col("_cnt")))).alias("_rank"))

    lo_v = picked.withColumnRenamed("_rank", "lo").withColumnRenamed("_v", "_lo_v")
    hi_v = picked.withColumn("hi", F.col("_rank")).drop("_rank") \
        .withColumnRenamed("_v", "_hi_v")
    res = wanted.join(lo_v, [*groups, "lo"]) \
        .withColumn("hi", F.least(F.col("lo") + 1, F.col("n") - 1)) \
        .join(hi_v, [*groups, "hi"]) \
        .select(*groups, "qi",
                (F.col("_lo_v") + F.col("frac") * (F.col("_hi_v") - F.col("_lo_v")))
                .alias("qv"))
    pivoted = res.groupBy(*groups).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("qv"))).alias(name)
          for i, name in enumerate(names)])
    return stats.join(pivoted, groups).select(*groups, "n", "min", "max", *names)


def distribution_distance(df: DataFrame, groups: Sequence[str], value: str, side: str) -> DataFrame:
    """``distance`` per group: the largest difference between the cumulative
    distributions of the rows where the boolean ``side`` holds and of the others.

    Nulls count on neither side; a group with rows on one side only has a null
    distance.  Sorted over many partitions like :func:`exact_quantiles`.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(
        df.filter(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v"))
        .agg(F.count_if(F.col(side)).alias("_a"), F.count_if(~F.col(side)).alias("_b"))
        .repartitionByRange(parts, *groups, "_v").withColumn("_pid", F.spark_partition_id()), "value-counts")
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("_pid", *groups).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b")).select(
        "_pid", *groups, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_a", "_b")],
        *[F.sum(c).over(Window.partitionBy(*groups)).alias(f"{c}_all") for c in ("_a", "_b")])
    upto = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = [(F.col(f"{c}_before") + F.col(f"{c}_upto")) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in ("_a", "_b")]
    return (counts.withColumns({f"{c}_upto": F.sum(c).over(upto) for c in ("_a", "_b")})
            .join(blocks, ["_pid", *groups]).groupBy(*groups).agg(F.max(F.abs(share[0] - share[1])).alias("distance")))


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                     qs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with exact ``n``, ``min`` and ``max``.

    ``percentile_approx`` keeps a bounded-size summary per group and merges
    partial summaries, so it never gathers a group's values.
    """
    v = F.col(value).cast("double")
    agg = df.filter(v.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.percentile_approx(v, list(qs), accuracy).alias("_q"))
    return agg.select(*groups, "n", "min", "max",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
