"""Near-duplicate embeddings through a neighbour graph (NN-descent).

Comparing all vectors with each other is quadratic.  Instead every vector keeps
a short list of its nearest neighbours so far:

1. Equal vectors are collapsed into one that counts for all of them.
2. Vectors meet in random cells (which side of some random planes they lie on).
   The nearest go on the lists.  All pairs in a cell at or above the threshold
   are links, also those that full lists have no room for.
3. Neighbours of neighbours are compared, and lists keep what is nearer, until
   hardly any list changes.
4. This is repeated from new cells.  The more vectors, the smaller the share of
   space in a cell, so the number of rounds grows until any one pair at the
   threshold has met with the wanted chance.  Rounds then go on until hardly any
   component is joined, and an audit, which compares a sample of vectors with
   all others, finds the wanted share of links within the components.
5. The members of each connected component are compared block by block to count
   their links, and only counts leave a block.

Cosines are computed in double precision.  Vectors that are null, zero, or hold
null or non-finite components link with nothing, and so do rows without an id.
Vectors of different length never link.  Of rows that repeat an id, the one
with the largest vector counts.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.graphs import components, small_side
from tillwise.session import materialize
from tillwise.sources.tables import read_table

log = logging.getLogger(__name__)

THRESHOLD = 0.9
NEIGHBOURS = 8
CELL = 512
TREES = 4
#: A round ends when fewer than this share of list entries changed, and after
#: so many steps at the latest.
SETTLED, STEPS = 0.01, 4
#: The wanted share of links, and how much the last round may still join.
RECALL, JOINED = 0.99, 0.001
#: The audit takes so many vectors at a time until it has seen enough links.
AUDITED, AUDITED_LINKS, AUDITS = 4096, 1000, 16
BLOCK = 512


def unit(vectors: pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length, scaled to length one."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    # Scaling by the largest component first keeps squares in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.groupBy("vec_id").agg(F.max("embedding").alias("vec"))
            .filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                    & F.exists("vec", lambda x: x != 0)))


def _in_blocks(members: DataFrame, key: str, size: int) -> DataFrame:
    """``members`` once per pair (``one``, ``two``) of blocks that their own
    block is in, so that any two rows with the same ``key`` meet."""
    blocks = members.groupBy(key).agg(F.ceil(F.count("*") / size).cast("long").alias("blocks"))
    return (members.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("one", F.least("block", "against")).withColumn("two", F.greatest("block", "against"))
            .drop("blocks", "against"))


def _planes(count: int) -> int:
    return max(0, math.ceil(math.log2(max(count, 1) / CELL)))


def rounds_needed(count: int) -> int:
    """Rounds until a pair at the threshold, among ``count`` vectors, has shared
    a cell with a chance of :data:`RECALL`."""
    share = (1 - math.acos(THRESHOLD) / math.pi) ** _planes(count)
    return 1 if share == 1 else math.ceil(math.log(1 - RECALL) / math.log(1 - share) / TREES)


def _cells(points: DataFrame, count: int, seed: int) -> DataFrame:
    """Each vector once per tree with its cell."""
    planes = _planes(count)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vec")])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                rows = unit(part.column("vec"))
                for tree in range(TREES):
                    normals = np.random.default_rng([seed, tree, int(size)]).normal(size=(size, planes))
                    side = (rows @ normals > 0) @ (1 << np.arange(planes, dtype=np.int64))
                    key = (side * TREES + tree) * 100_003 + size
                    yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("vec"), pa.array(key)],
                                                     ["vec_id", "vec", "cell"])

    kind = points.schema["vec"].dataType.simpleString()
    return points.select("vec_id", "vec").mapInArrow(sides, f"vec_id long, vec {kind}, cell long")


def _reached(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that links reach."""
    first = np.arange(len(links))
    unseen = links.any(axis=1)
    for row in np.flatnonzero(unseen):
        front = np.array([row]) if unseen[row] else first[:0]
        unseen[row] = False
        while len(front):
            first[front] = row
            front = np.flatnonzero(links[front].any(axis=0) & unseen)
            unseen[front] = False
    return first


def _met_in_cell(table: pa.Table) -> pa.Table:
    """The nearest of each vector, and without a cosine the pairs that connect
    what the cell's links connect."""
    ids = table.column("vec_id").to_numpy()
    rows = unit(table.column("vec").combine_chunks())
    cosines = rows @ rows.T
    np.fill_diagonal(cosines, -2)
    first = _reached(cosines >= THRESHOLD)
    tied = np.flatnonzero(first != np.arange(len(ids)))
    k = min(NEIGHBOURS, len(ids) - 1)
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    cosine = np.r_[np.take_along_axis(cosines, near, 1).ravel(), np.zeros(len(tied))]
    return pa.table({"vec_id": np.r_[np.repeat(ids, k), ids[tied]],
                     "other": np.r_[ids[near].ravel(), ids[first[tied]]],
                     "cosine": pa.array(cosine, mask=np.arange(len(cosine)) >= len(ids) * k)})


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of members of one neighbourhood that would enter one's list."""
    for batch in batches:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        members = batch.column("members")
        bounds = members.offsets.to_numpy()
        flat = members.values
        ids, worst, vecs = (flat.field(n) for n in ("id", "worst", "vec"))
        ids, worst = ids.to_numpy(), worst.to_numpy()
        for a, b in zip(bounds[:-1], bounds[1:]):
            rows = unit(vecs.slice(a, b - a))
            cosines = np.triu(rows @ rows.T, 1)
            x, y = np.nonzero(cosines > np.minimum.outer(worst[a:b], worst[a:b]).clip(1e-9))
            found.append((ids[a:b][x], ids[a:b][y], cosines[x, y]))
        x, y, cosine = (np.concatenate(c) for c in zip(*found)) if found else (ids[:0], ids[:0], worst[:0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[x, y]), pa.array(np.r_[y, x]), pa.array(np.r_[cosine, cosine])],
            ["vec_id", "other", "cosine"])


def _shortlist(pairs: DataFrame) -> DataFrame:
    """The nearest :data:`NEIGHBOURS` of each vector."""
    best = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "other")
    return materialize(
        pairs.filter("vec_id <> other").groupBy("vec_id", "other").agg(F.max("cosine").alias("cosine"))
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= NEIGHBOURS), "neighbours")


def _descend(points: DataFrame, lists: DataFrame) -> DataFrame:
    """Compare neighbours of neighbours until the lists settle."""
    for _ in range(STEPS):
        # A popular vector is in many lists; as many of those as a list is long,
        # the nearest, stand for them in its neighbourhood.
        near = Window.partitionBy("other").orderBy(F.desc("cosine"), "vec_id")
        back = (lists.withColumn("place", F.row_number().over(near)).filter(F.col("place") <= NEIGHBOURS)
                .select(F.col("other").alias("centre"), F.col("vec_id").alias("id")))
        around = lists.select(F.col("vec_id").alias("centre"), F.col("other").alias("id")).unionByName(back)
        worst = lists.groupBy("vec_id").agg(
            F.when(F.count("*") == NEIGHBOURS, F.min("cosine")).otherwise(0.0).alias("worst"))
        known = points.join(worst, "vec_id").select(F.col("vec_id").alias("id"), "worst", "vec")
        found = (around.distinct().join(known, "id").withColumn("size", F.size("vec"))
                 .groupBy("centre", "size").agg(F.collect_list(F.struct("id", "worst", "vec")).alias("members"))
                 .select("members").mapInArrow(_compared, "vec_id long, other long, cosine double"))
        after = _shortlist(found.unionByName(lists.select("vec_id", "other", "cosine")))
        changed = after.join(lists, ["vec_id", "other"], "left_anti").count()
        lists = after
        if changed <= SETTLED * NEIGHBOURS * max(1, lists.select("vec_id").distinct().count()):
            break
    return lists


def _audit(points: DataFrame, stars: DataFrame, count: int) -> float:
    """The share of a sample's links, all of them, that lie within components."""
    placed = points.join(stars.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", "vec", F.coalesce("root", "vec_id").alias("root"))
    parts = max(1, math.ceil(count / AUDITED))
    total = known = 0
    for part in range(min(parts, AUDITS)):
        sample = placed.filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        links, within = _links_of(placed, sample)
        total, known = total + links, known + within
        if total >= AUDITED_LINKS:
            break
    else:
        if parts > AUDITS:
            log.warning("links are rare: the audit saw %d, of which %d were found", total, known)
    return known / total if total else 1.0


def _links_of(placed: DataFrame, sample: pa.Table) -> tuple[int, int]:
    """How many links the ``sample`` has, and how many within a component."""
    by_size = {}
    lengths = pc.list_value_length(sample.column("vec"))
    for size in pc.unique(lengths).to_pylist():
        part = sample.filter(pc.equal(lengths, size))
        by_size[size] = (part.column("vec_id").to_numpy(), part.column("root").to_numpy(),
                         unit(part.column("vec").combine_chunks()))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = known = 0
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vec"))
            for size in set(sizes.to_pylist()) & set(by_size):
                part = batch.filter(pc.equal(sizes, size))
                ids, roots, rows = by_size[size]
                # Rounding must not make a link here of what is none elsewhere.
                near = rows @ unit(part.column("vec")).T >= THRESHOLD + 1e-12
                near &= ids[:, None] != part.column("vec_id").to_numpy()
                total += int(near.sum())
                known += int((near & (roots[:, None] == part.column("root").to_numpy())).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([known])], ["total", "known"])

    found = placed.mapInArrow(links, "total long, known long").agg(F.sum("total"), F.sum("known")).first()
    return found[0] or 0, found[1] or 0


def linked(points: DataFrame) -> DataFrame:
    """The components (``node``, ``root``) of ``points`` (``vec_id``, ``vec``)."""
    count = points.count()
    lists = stars = None
    joined = 0
    for seed in itertools.count():
        met = materialize(
            _in_blocks(_cells(points, count, seed), "cell", 2 * CELL).groupBy("cell", "one", "two")
            .applyInArrow(_met_in_cell, "vec_id long, other long, cosine double"), "met")
        near = met.filter("cosine is not null")
        lists = _descend(points, _shortlist(near if lists is None else near.unionByName(lists.select(near.columns))))
        edges = met.filter("cosine is null").unionByName(lists.filter(F.col("cosine") >= THRESHOLD).select(
            met.columns)).select(F.col("vec_id").alias("a"), F.col("other").alias("b"))
        if stars is not None:
            edges = edges.unionByName(stars.toDF("a", "b"))
        stars = components(edges)
        before, joined = joined, stars.count()
        settled = joined - before <= JOINED * joined or not _planes(count)
        if seed + 1 >= rounds_needed(count) and settled and _audit(points, stars, count) >= RECALL:
            return stars


def _block_links(key: tuple, table: pa.Table) -> pa.Table:
    """Links of each vector within one pair of a component's blocks."""
    ids, block, copies = (table.column(c).to_numpy() for c in ("vec_id", "block", "copies"))
    rows = unit(table.column("vec").combine_chunks())
    one, two = (block == key[i].as_py() for i in (1, 2))
    links = rows[one] @ rows[two].T >= THRESHOLD
    if key[1] == key[2]:
        np.fill_diagonal(links, False)
        return pa.table({"vec_id": ids, "n_links": links @ copies})
    return pa.table({"vec_id": np.r_[ids[one], ids[two]],
                     "n_links": np.r_[links @ copies[two], copies[one] @ links]})


def link_counts(points: DataFrame, stars: DataFrame) -> DataFrame:
    """``vec_id`` and ``n_links``, the links to other vectors and their copies,
    for the members of all components."""
    members = stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
    placed = _in_blocks(points.join(members.withColumnRenamed("node", "vec_id"), "vec_id"), "root", BLOCK)
    return (placed.groupBy("root", "one", "two").applyInArrow(_block_links, "vec_id long, n_links long")
            .groupBy("vec_id").agg(F.sum("n_links").alias("n_links")))


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether that is the row's own) for each ``vec_id``."""
    # Two 64-bit hashes with different seeds tell vectors apart.
    usable = materialize(_usable(vectors).withColumns(
        {"hash": F.xxhash64("vec"), "hash2": F.xxhash64(F.lit(1), "vec")}), "vectors")
    leaders = materialize(usable.groupBy("hash", "hash2").agg(
        F.min("vec_id").alias("leader"), F.count("*").alias("copies")), "leaders")
    points = materialize(usable.join(leaders.select(F.col("leader").alias("vec_id"), "copies"), "vec_id")
                         .select("vec_id", "vec", "copies"), "points")
    stars = linked(points)
    of_leader = (leaders.join(link_counts(points, stars).withColumnRenamed("vec_id", "leader"), "leader", "left")
                 .join(stars.withColumnRenamed("node", "leader"), "leader", "left")
                 .select("hash", "hash2", F.coalesce("root", "leader").alias("root"),
                         (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = (usable.select("vec_id", "hash", "hash2")
             .join(small_side(materialize(of_leader, "links")), ["hash", "hash2"]).drop("hash", "hash2"))
    component = F.coalesce("root", "vec_id")
    return (vectors.select("vec_id").distinct().join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings``."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
