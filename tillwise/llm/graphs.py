"""Connected components and size-checked joins for the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import materialize

#: Narrow tables up to this many rows may be broadcast (tens of megabytes).
BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, elements: str | None = None) -> DataFrame:
    """``df`` marked for broadcast if it is counted to be small, else as it is,
    so that a larger table is joined by a shuffle.

    ``elements`` names an array column whose entries count as rows.  ``df``
    should be stored, as it is read for the count.
    """
    rows = df.agg(F.sum(F.size(elements))).first()[0] or 0 if elements else df.count()
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def version(*columns: str) -> Column:
    """A hash of ``text`` and other columns, to tell rows that share an id apart."""
    return F.xxhash64(F.isnull("text"), "text", *columns)


def without(docs: DataFrame, rejected: DataFrame, *columns: str) -> DataFrame:
    """``docs`` without the ``rejected`` rows, which are given by ``doc_id`` and
    the :func:`version` of their text and ``columns``.

    A verdict on texts is stored this way, without a second copy of them.
    """
    rejected = materialize(rejected.select(
        F.col("doc_id").alias("rejected_id"), F.col("version").alias("rejected_version")), "rejected")
    return docs.alias("docs").join(
        small_side(rejected).alias("rejected"),
        F.col("docs.doc_id").eqNullSafe(F.col("rejected.rejected_id"))
        & (version(*columns) == F.col("rejected.rejected_version")), "left_anti")


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node that each node with an
    edge can reach.  ``edges`` has the columns ``a`` and ``b`` of one type.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Minima are combined before the shuffle, and the joins leave skewed keys to
    adaptive execution.  Roots themselves are not returned.
    """
    stars = materialize(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("node"),
                                      F.least("a", "b").alias("root")).distinct(), "edges")
    before = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"),
                                              F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        large = both.filter("root > node").join(low, "node").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        large = materialize(large.distinct(), "edges")
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .filter("node <> root"))
        stars = materialize(
            small.unionByName(low.select("node", F.col("low").alias("root"))).distinct(), "edges")
