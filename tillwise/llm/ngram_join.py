"""Near-duplicate texts: a Jaccard self-join on sets of five-word shingles.

Two texts link when their sets of distinct shingles have a Jaccard similarity
of 0.8 or more.  The join is exact:

1. Texts with equal sets form one class; only classes are compared.
2. Every set is folded into a sketch: its shingles are dealt to blocks, and
   each block holds the XOR (the parity) of its shingles.  A shingle that only
   one of two sets has changes one block, so the number of blocks in which two
   sketches differ never exceeds the sets' symmetric difference.
3. Similar sets have similar sizes, and their size bounds that difference.  So
   within a band of sizes, a pair that links must agree in a known number of
   blocks (pigeonhole).  Blocks are joined on their value.
4. Pairs that agree often enough are compared on a short parity sketch of single
   bits, whose Hamming distance is no larger than the sets' difference either.
   What passes ties two classes into one cluster, so every link lies in a cluster.
5. The full sets of a cluster meet in one task, or in one per two blocks of a
   large cluster, and are compared there.

Only components are returned, so a task never lists all pairs of a large group: it
gives just those that tie together what was apart.  For the same reason each block
value first ties its holders to one leader; only holders that are still in
different clusters are then compared with each other.

Words are runs of non-white-space bytes with A-Z in lower case.  Texts of fewer
than five words have their whole word sequence as their only shingle; null or
blank texts have none and link with nothing.  Rows that repeat an id are
compared as texts of their own.  Shingles and sets are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.graphs import components, small_side
from tillwise.llm.hashing import mix, slices, utf8, word_hashes
from tillwise.session import materialize, scratch_tables
from tillwise.sources.tables import read_table

WORDS = 5
#: Blocks in which two linked sets must agree, at least.
AGREE = 2
#: Members of one group that a task compares with as many others at a time, and
#: the shingles that they may have together.
HOLDERS = 2048
HELD_SHINGLES = 2_000_000
#: Bits of the short sketch that candidates are compared on, at least.  Larger sets
#: have the next power of two, so that unlike ones always differ in enough bits.
SKETCH_BITS = 1024
_FACTORS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(*utf8(texts))
    runs = mix(sum(words[i:len(words) - WORDS + 1 + i] * _FACTORS[i] for i in range(WORDS))
               if len(words) >= WORDS else words[:0])
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WORDS:
            yield np.unique(runs[a:b - WORDS + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * _FACTORS[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set."""
    total = np.sum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles at each bit, as 64-bit integers.

    The XOR of a sketch's halves is the set's sketch of half as many bits.
    """
    width = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
    bits = (mix(shingles + np.uint64(1)) % np.uint64(width)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=width) & 1).astype(bool)).view(np.int64)


def bits_apart(flat: np.ndarray, words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits the sketches ``a`` and ``b`` differ, pair by pair.

    ``flat`` holds all sketches one after the other, ``words`` their lengths.  The
    longer one of a pair has at most twice the other's length and is folded.
    """
    first = np.cumsum(words) - words
    short, apart = np.minimum(words[a], words[b]), np.zeros(len(a), np.int64)
    for width in np.unique(short):
        def rows(of: np.ndarray) -> np.ndarray:
            at = first[of][:, None] + np.arange(width)
            found, longer = flat[at], words[of] > width
            found[longer] ^= flat[at[longer] + width]
            return found
        same = short == width
        apart[same] = np.bitwise_count(rows(a[same]) ^ rows(b[same])).sum(axis=1, dtype=np.int64)
    return apart


def _bands() -> list[int]:
    """The largest set size of each band; each is 1.6 times the one before."""
    tops = [5]
    while tops[-1] < 2**40:
        tops.append(tops[-1] * 8 // 5)
    return tops


_TOPS = np.array(_bands())


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """Join keys of a set: the values of its sketch's blocks.

    For its own band of sizes, and for the next one if a similar set can lie
    there, the set gives its first blocks up to one more than :data:`AGREE` - 1
    plus the largest possible difference; empty blocks count only for sets that
    do not fill that many.
    """
    n = len(shingles)
    largest = n * 5 // 4
    if n < 4:  # these are similar to equal sets only
        return shingles[:0]
    keys = []
    own = int(np.searchsorted(_TOPS, n))
    for band in range(own, own + 1 + int(largest > _TOPS[own])):
        top = int(_TOPS[band])
        differ = (n + min(largest, top)) // 9
        blocks = 2 * top // 9 + top // 100 + AGREE + 2
        block = (mix(shingles + np.uint64(band)) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        block = block[order]
        at = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        value, block = np.bitwise_xor.reduceat(shingles[order], at), block[at]
        needed = differ + AGREE
        if len(block) < needed:
            value = np.r_[value, np.zeros(blocks - len(block), np.uint64)]
            block = np.r_[block, np.setdiff1d(np.arange(blocks), block)]
        else:
            value, block = value[:needed], block[:needed]
        keys.append(mix(value ^ mix((block + (band << 40)).astype(np.uint64))))
    return np.concatenate(keys)


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = list(shingle_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64())], ["doc_id", "node", "n_shingles"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()  # a task gives the keys of equal sets once
    for batch in batches:
        for part in slices(batch, "text"):
            nodes, keys = [], []
            for s in shingle_sets(part.column("text")):
                if len(s) and (node := set_id(s)) not in seen:
                    seen.add(node)
                    keys.append(block_keys(s))
                    nodes.append(np.full(len(keys[-1]), node, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))],
                    ["key", "node"])


def _sketches(batches: Iterator[pa.RecordBatch], whole: bool = False) -> Iterator[pa.RecordBatch]:
    """The class, size and short sketch of each text, and its ``whole`` set if
    wanted; a task gives equal sets once."""
    seen = set()
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for s in shingle_sets(part.column("text")):
                if len(s) and (node := set_id(s)) not in seen:
                    seen.add(node)
                    rows.append((node, len(s), bit_sketch(s), s.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())][:3 + whole])],
                ["node", "size", "sketch", "shingles"][:3 + whole])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sketches(batches, whole=True)


def _texts_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts of the rows whose id one of ``classes`` (column ``id``) has."""
    ids = materialize(classes.select("id").distinct(), "ids")
    return docs.join(small_side(ids), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")


def _near(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of classes whose sketches are close enough."""
    side = lambda node: sketches.select(
        F.col("node").alias(node), F.col("size").alias(f"size_{node}"), F.col("sketch").alias(f"sketch_{node}"))
    xor = lambda x, y: x.bitwiseXOR(y)

    def folded(own: str, other: str) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(
            F.slice(own, 1, half), F.slice(own, half + 1, half), xor)).otherwise(F.col(own))

    apart = F.aggregate(F.zip_with(folded("sketch_a", "sketch_b"), folded("sketch_b", "sketch_a"),
                                   lambda x, y: F.bit_count(xor(x, y))),
                        F.lit(0), lambda total, bits: total + bits)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter((F.least("size_a", "size_b") * 5 >= F.greatest("size_a", "size_b") * 4)
                    & (apart * 9 <= F.col("size_a") + F.col("size_b"))).select("a", "b"))


def _paired(held: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Classes of different components that have enough of ``key`` in common."""
    return (held.join(other, key).filter("root <> other_root")
            .groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            .agg(F.count("*").alias("agree")))


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets link."""
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= 80 * (len(a) + len(b) - common)


def _tied(rows: pa.Table) -> pa.RecordBatch:
    """Pairs that tie together the roots of each team, as far as they belong together.

    Two rows do if their sketches are close and, where the rows have them, their
    full sets are similar.  Every row is compared with those up to the end of its
    team, a distance at a time, so all teams move on together; rows whose roots
    are tied already are passed over.
    """
    team, side, node, root, size = (rows.column(c).to_numpy() for c in ("team", "side", "node", "root", "size"))
    # Unsigned, as numpy counts the bits of a negative number's absolute value.
    sketches = pc.list_flatten(rows.column("sketch")).to_numpy().view(np.uint64)
    words = pc.list_value_length(rows.column("sketch")).to_numpy()
    if whole := "shingles" in rows.column_names:
        shingles = np.split(pc.list_flatten(rows.column("shingles")).to_numpy().view(np.uint64), np.cumsum(size)[:-1])
    start, end = np.searchsorted(team, team), np.searchsorted(team, team, "right")
    names, label = np.unique(root, return_inverse=True)
    parent = np.arange(len(names))

    def top(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    at, pairs, distance, changed = np.arange(len(team)), [], 1, True
    while len(at := at[at + distance < end[at]]):
        if changed:  # teams with one root left are done
            while (parent[parent] != parent).any():
                parent = parent[parent]
            label = parent[label]
            firsts = np.unique(start)
            several = np.minimum.reduceat(label, firsts) != np.maximum.reduceat(label, firsts)
            at = at[several[np.searchsorted(firsts, start[at])]]
            changed = False
        a, b = at, at + distance
        # Teams of two blocks compare across them; each block has its own team.
        fits = ((label[a] != label[b]) & ((side[a] != side[b]) | (side[a] < 0))
                & (np.minimum(size[a], size[b]) * 5 >= np.maximum(size[a], size[b]) * 4))
        a, b = a[fits], b[fits]
        near = bits_apart(sketches, words, a, b) * 9 <= size[a] + size[b]
        for i, j in zip(a[near].tolist(), b[near].tolist()):
            x, y = top(label[i]), top(label[j])
            if x != y and (not whole or _similar(shingles[i], shingles[j])):
                parent[max(x, y)] = min(x, y)
                pairs.append((node[i], node[j]))
                changed = True
        distance += 1
    found = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_tied` for rows that arrive sorted by ``team``."""
    held: list[pa.RecordBatch] = []  # the last team may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        team = batch.column("team").to_numpy()
        last = int(np.searchsorted(team, team[-1]))
        if held and held[0].column("team")[-1].as_py() != team[-1] or last:
            yield _tied(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks())
            held = []
        held.append(batch.slice(last))
    if held:
        yield _tied(pa.Table.from_batches(held).combine_chunks())


def _teams(members: DataFrame, group: str) -> DataFrame:
    """``members`` with the columns ``team`` and ``side``: each group is cut into
    its number of ``blocks``, and every two blocks of it meet in a team."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("team", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own"))))


def _compared(members: DataFrame, *more: str) -> DataFrame:
    """The pairs of :func:`_tied` in all teams."""
    return (members.select("team", "side", "node", "root", "size", "sketch", *more)
            .repartition("team").sortWithinPartitions("team").mapInArrow(_ties, "a long, b long"))


def _clusters(shared: DataFrame, sketches: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for the classes that may link with another.

    ``shared`` holds the block values that several classes have.
    """
    edges: list[DataFrame] = []

    def settle(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        edges.append(materialize(pairs, "close"))
        stars = components(reduce(DataFrame.unionByName, edges))
        return shared.join(stars, "node", "left").select(
            "key", "node", F.coalesce("root", "node").alias("root")), stars

    held = shared.withColumn("root", F.col("node"))
    for leader in (F.min, F.max):
        first = held.groupBy("key").agg(leader(F.struct("node", "root")).alias("o")).select(
            "key", F.col("o.node").alias("other"), F.col("o.root").alias("other_root"))
        held, _ = settle(_near(_paired(held, first, "key").filter(F.col("agree") >= AGREE), sketches))
    # What is left: values held in several clusters, such as those of a passage
    # that many texts quote.  Values with the same holders say the same.
    values = (held.groupBy("key").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("who"),
        F.min("root").alias("x"), F.max("root").alias("y"))
        .filter("x <> y").groupBy("holders", "who").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("holders") / HOLDERS).cast("int").alias("blocks")))
    held = materialize(held.join(values, "key"), "blocks")
    return settle(_compared(_teams(held, "key").join(sketches, "node")))[1]


def _linked(clusters: DataFrame, wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for the classes that link with another."""
    members = clusters.select("node", F.col("root").alias("cluster"))
    members = members.unionByName(members.select(F.col("cluster").alias("node"), "cluster").distinct())
    members = materialize(members.join(wanted, "node"), "members")
    blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / HOLDERS, F.sum("n_shingles") / HELD_SHINGLES)).cast("int").alias("blocks"))
    dealt = materialize(members.join(blocks, "cluster").select("node", "cluster", "blocks"), "members")
    sets = _texts_of(docs, members).mapInArrow(
        _sets, "node long, size long, sketch array<long>, shingles array<long>")
    met = _teams(sets.join(small_side(dealt), "node"), "cluster").withColumn("root", F.col("node"))
    return components(materialize(_compared(met, "shingles"), "links"))


def _rooted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (the text's class), ``n_shingles`` and ``root`` (its
    component) for each row of ``docs``; blank texts have no class."""
    docs = docs.select("doc_id", "text")
    classes = materialize(docs.mapInArrow(
        _classes, "doc_id long, node long, n_shingles long"), "classes")
    with scratch_tables(docs.sparkSession):
        keys = docs.mapInArrow(_keys, "key long, node long")
        nodes = F.expr("min(node) over (partition by key) <> max(node) over (partition by key)")
        shared = materialize(keys.withColumn("several", nodes).filter("several")
                             .select("key", "node").distinct(), "blocks")
        wanted = materialize(
            classes.join(shared.select("node").distinct(), "node").groupBy("node")
            .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles")), "classes")
        sketches = materialize(
            _texts_of(docs, wanted).mapInArrow(_sketches, "node long, size long, sketch array<long>")
            .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sketches")
        stars = materialize(_linked(_clusters(shared, sketches), wanted, docs), "components", keep=True)
    return classes.join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``
    (columns ``doc_id`` and ``text``); the component's id is its smallest
    ``doc_id``."""
    rooted = _rooted(docs)
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def _with_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            nodes = [set_id(s) if len(s) else None for s in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(nodes, pa.int64())], ["doc", "node"])


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component one row
    with the smallest ``doc_id`` stays, and so does every blank text.  Where
    rows share that id, or have none, a hash of the row decides."""
    rooted = materialize(_rooted(docs).select("doc_id", "node", "root"), "rooted")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node")).alias("first")
    keep = (rooted.filter("root is not null").groupBy("root").agg(first).select("first.doc_id", "first.node")
            .unionByName(rooted.filter("root is null").select("doc_id", "node").distinct()))
    shared = rooted.groupBy("doc_id").agg((F.count("*") > 1).alias("shared")).withColumnRenamed("doc_id", "id")
    keep = materialize(keep.join(shared, F.col("doc_id").eqNullSafe(F.col("id")))
                       .select(F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_node"), "shared"), "kept")
    # Column names of the documents are their own: both sides are told apart.
    docs, same_id = docs.alias("docs"), F.col("docs.doc_id").eqNullSafe(F.col("keep.kept_id"))
    once = docs.join(small_side(keep.filter("not shared")).alias("keep"), same_id, "left_semi")
    shared = keep.filter("shared")
    if shared.isEmpty():
        return once
    # An id alone does not tell these rows apart, so their texts are read again.
    rows = docs.join(small_side(shared.select("kept_id").distinct()).alias("keep"), same_id, "left_semi").select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    kind = rows.schema["doc"].dataType.simpleString()
    rows = rows.mapInArrow(_with_class, f"doc {kind}, node long").join(
        small_side(shared), F.col("doc.doc_id").eqNullSafe(F.col("kept_id"))
        & F.col("node").eqNullSafe(F.col("kept_node")), "left_semi")
    chosen = (rows.filter("node is not null").groupBy("doc.doc_id", "node")
              .agg(F.min_by("doc", F.xxhash64("doc")).alias("doc")).select("doc.*"))
    return once.unionByName(chosen).unionByName(rows.filter("node is null").select("doc.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
