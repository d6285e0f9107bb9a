"""Removing passages that repeat across documents, by sorting suffixes.

A byte goes if a 50-byte string that covers it also starts in a document with a
smaller id.  Sorting every suffix of a large corpus would shuffle each byte many
times over, so suffixes are sorted only where texts can repeat:

1. Of texts that are equal as a whole, the one with the smallest id stays and
   the rest go entirely.
2. In every 50-byte window the 16-byte string with the smallest hash is an
   anchor.  Equal windows have equal anchors, so only anchors that several
   documents hold can lie in a repeated window.
3. The surroundings of those anchors meet by anchor.  Equal surroundings are
   settled at once in favour of the smallest id.  The distinct ones are joined
   into one string, its suffixes are sorted in two stages, and neighbours in
   that order with a common prefix of 50 bytes are the repeated windows.

Texts are treated as UTF-8 bytes, null as empty; matches never cross documents
and are judged on the input, not on what is left.  Rows that share an id never
remove text from each other, and rows without an id neither lose nor claim any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.graphs import small_side
from tillwise.llm.hashing import hash_windows, slices, utf8
from tillwise.session import materialize, scratch_tables
from tillwise.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
#: Anchor positions in one window.
PLACES = LENGTH - ANCHOR + 1
#: Bytes of distinct surroundings that are sorted at a time.
CHUNK_BYTES = 1_500_000


def _sliding(values: np.ndarray, pick, width: int) -> np.ndarray:
    """The minimum or maximum (``pick``) of each run of ``width`` values."""
    found, size = values, 1
    while size * 2 <= width:
        found = pick(found[:-size], found[size:])
        size *= 2
    n = len(values) - width + 1
    return pick(found[:n], found[width - size:width - size + n])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all texts in ``data``."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = hash_windows(data, ANCHOR)
    order = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    smallest = _sliding(order, np.minimum, PLACES)
    smallest[text[:len(smallest)] != text[LENGTH - 1:]] = 0  # it would cross texts
    around = np.zeros(len(order) + PLACES - 1, np.uint32)
    around[PLACES - 1:][:len(smallest)] = smallest
    at = np.flatnonzero(_sliding(around, np.maximum, PLACES) == order)
    return at, hashes[at]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            at, keys = anchors(data, offsets)
            text = np.searchsorted(offsets, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), part.column("doc_id").take(pa.array(text)),
                 pa.array((at - offsets[text]).astype(np.int32))], ["key", "doc_id", "at"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that windows around each shared anchor can cover.

    Rows carry a hash of them; the bytes themselves come once per task.
    """
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch, "text"):
            rows: list[tuple] = []
            ids = zip(part.column("doc_id").to_pylist(), part.column("version").to_pylist(),
                      part.column("text").to_pylist(), part.column("places").to_pylist())
            for doc_id, version, text, places in ids:
                data = text.encode()
                for at in sorted(set(places)):
                    start = max(0, at - PLACES + 1)
                    around = data[start:at + LENGTH]
                    if len(around) < LENGTH or at + ANCHOR > len(data):
                        continue
                    digest = hashlib.blake2b(around, digest_size=16).digest()
                    whole = int.from_bytes(digest[:8], "little", signed=True)
                    key = int.from_bytes(hashlib.blake2b(data[at:at + ANCHOR], digest_size=8).digest(),
                                         "little", signed=True)
                    first = whole not in seen
                    if first:
                        seen.add(whole)
                    rows.append((key, whole, doc_id, version, start, len(around), around if first else None))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["key", "whole", "doc_id", "version", "start", "size", "around"])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All positions of ``text`` in the order of the suffixes that start there,
    compared over at least :data:`LENGTH` bytes.

    Only suffixes smaller than their successors are sorted directly.  The rest
    follow from one scan over the buckets of equal first bytes: when a suffix
    has its place, the larger one that begins a byte earlier takes the next
    free place in its own bucket.
    """
    n = len(text)
    change = np.flatnonzero(text[:-1] != text[1:])
    following = np.searchsorted(change, np.arange(n))
    rising = np.ones(n, bool)
    inside = following < len(change)
    rising[inside] = text[change[following[inside]]] < text[change[following[inside]] + 1]
    padded = np.r_[text, np.zeros(LENGTH, np.uint8)]
    small = np.flatnonzero(rising)
    windows = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)
    small = small[np.argsort(windows[small].view(f"S{LENGTH}").ravel(), kind="stable")]
    bucket_ends = np.searchsorted(text[small], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        placed = waiting[byte]
        step = np.concatenate(placed) if placed else small[:0]
        larger = [step]
        while len(step):  # runs of one byte stay in this bucket
            step = step[step > 0] - 1
            step = step[text[step] == byte]
            larger.append(step)
        bucket = np.concatenate([*larger, small[bucket_ends[byte]:bucket_ends[byte + 1]]])
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        ends = np.searchsorted(np.sort(first), np.arange(257))
        for target in np.flatnonzero(np.diff(ends)):
            waiting[target].append(before[ends[target]:ends[target + 1]])
    return np.concatenate(order) if order else small


def repeated_windows(texts: list[bytes], owners: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans of each text whose 50-byte windows also occur in a text with a
    smaller owner: number of the text, start and end."""
    if not texts:
        return
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # separators: 0
    starts = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    order = suffix_order(joined)
    owner_text = np.searchsorted(starts, order, side="right") - 1
    whole = order + LENGTH <= starts[owner_text] + sizes[owner_text]
    order, owner_text = order[whole], owner_text[whole]
    if not len(order):
        return
    rows = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)[order]
    differs = rows[1:] != rows[:-1]
    prefix = np.where(differs.any(1), differs.argmax(1), LENGTH)
    runs = np.flatnonzero(np.r_[True, prefix < LENGTH])
    smallest = np.minimum.reduceat(owners[owner_text], runs)
    smallest = np.repeat(smallest, np.diff(np.r_[runs, len(order)]))
    hits = np.sort(order[smallest < owners[owner_text]])
    if not len(hits):
        return
    text = np.searchsorted(starts, hits, side="right") - 1
    breaks = np.flatnonzero(np.r_[True, (np.diff(hits) > 1) | (np.diff(text) > 0)])
    lasts = np.r_[breaks[1:], len(hits)] - 1
    for a, b in zip(breaks, lasts):
        t = text[a]
        yield int(t), int(hits[a] - starts[t]), int(hits[b] - starts[t]) + LENGTH


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed spans, from surroundings sorted by anchor, content and id."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        whole = table.column("whole").to_numpy()
        doc_id = table.column("doc_id").to_numpy()
        start = table.column("start").to_numpy().astype(np.int64)
        size = table.column("size").to_numpy()
        first = np.flatnonzero(np.r_[True, whole[1:] != whole[:-1]])
        group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(whole)]))
        later = doc_id > doc_id[first][group]
        # Equal windows hold the same anchor, so surroundings that are the only
        # ones of their anchor need no sorting.
        edge = np.r_[True, np.diff(table.column("key").to_numpy()[first]) != 0, True]
        unsettled = np.flatnonzero(~(edge[:-1] & edge[1:]))
        number = np.full(len(first), -1)
        number[unsettled] = np.arange(len(unsettled))
        number = number[group]
        given = np.flatnonzero(table.column("around").is_valid().to_numpy() & (number >= 0))
        texts = [b""] * len(unsettled)
        for g, content in zip(number[given], table.column("around").take(pa.array(given)).to_pylist()):
            texts[g] = content
        rows, begins, ends = [np.flatnonzero(later)], [start[later]], [(start + size)[later]]
        own = np.flatnonzero(~later)
        bounds = np.searchsorted(group[own], np.arange(len(first) + 1))
        for text, a, b in repeated_windows(texts, doc_id[first][unsettled]):
            at = own[bounds[unsettled[text]]:bounds[unsettled[text] + 1]]
            rows.append(at)
            begins.append(start[at] + a)
            ends.append(start[at] + b)
        rows = pa.array(np.concatenate(rows))
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id").take(rows).combine_chunks(),
             table.column("version").take(rows).combine_chunks(),
             pa.array(np.concatenate(begins)), pa.array(np.concatenate(ends))],
            ["doc_id", "version", "start", "end"])

    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        waiting.append(batch)
        held += batch.column("around").nbytes + batch.num_rows
        if held < CHUNK_BYTES:
            continue
        table = pa.Table.from_batches(waiting)
        keys = table.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
        if cut:
            yield settle(table.slice(0, cut).combine_chunks())
            waiting = table.slice(cut).combine_chunks().to_batches()
            held = sum(b.column("around").nbytes + b.num_rows for b in waiting)
    if waiting and sum(b.num_rows for b in waiting):
        yield settle(pa.Table.from_batches(waiting).combine_chunks())


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The bytes to remove: ``doc_id``, ``version`` (a hash of the text),
    ``start`` and ``end``.  Spans may overlap."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).filter(
        f"doc_id is not null and octet_length(text) >= {LENGTH}")
    whole = materialize(docs.select(
        "doc_id", "version", F.octet_length("text").cast("long").alias("size"),
        F.md5("text").alias("digest")), "digests")
    first = whole.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = materialize(whole.join(first.filter("first < last"), "digest").filter("doc_id > first")
                         .select("doc_id", "version", F.lit(0).cast("long").alias("start"),
                                 F.col("size").alias("end")), "copies")
    originals = docs.join(small_side(copies.select("doc_id", "version")), ["doc_id", "version"], "left_anti")
    shared = (originals.select("doc_id", "text").mapInArrow(_anchor_rows, "key long, doc_id long, at int")
              .withColumn("several", F.expr("min(doc_id) over (partition by key)"
                                            " <> max(doc_id) over (partition by key)"))
              .filter("several"))
    places = materialize(shared.groupBy("doc_id").agg(F.collect_list("at").alias("places")), "anchors")
    around = (originals.join(places, "doc_id").select("doc_id", "version", "text", "places")
              .mapInArrow(_surroundings, "key long, whole long, doc_id long, version long, start int,"
                                         " size int, around binary"))
    spans = (around.repartition("key").sortWithinPartitions("key", "whole", "doc_id")
             .mapInArrow(_repeats, "doc_id long, version long, start long, end long"))
    return copies.unionByName(spans)


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                data = (text or "").encode()
                kept, at, runs, end = [], 0, 0, -1
                for first, last in sorted((s["start"], s["end"]) for s in spans or ()):
                    if first > end:
                        runs += 1
                        kept.append(data[at:first])
                    at = end = max(end, last)
                left = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(left), runs,
                             left.decode("utf-8", "ignore") if as_text else left))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), *[pa.array(c, pa.int64()) for c in columns[:3]],
                 pa.array(columns[3], pa.string() if as_text else pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """The struct column ``doc`` of ``docs`` with what is left of its text.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``: the remaining bytes, or as text without the characters that a cut
    has split.
    """
    rows = docs.select("doc", "doc.doc_id", "doc.text")
    keyed = docs.select("doc", "doc.doc_id", F.xxhash64("doc.text").alias("version"))
    with scratch_tables(docs.sparkSession):
        spans = materialize(
            repeated_spans(rows).groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version"))
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans", keep=True)
    kind = docs.schema["doc"].dataType.simpleString()
    # Each text is shuffled once, inside its row.
    return (keyed.join(spans, (F.col("doc_id") == F.col("of")) & (F.col("version") == F.col("of_version")), "left")
            .select("doc", "doc.text", "spans")
            .mapInArrow(lambda batches: _cut(batches, as_text),
                        f"doc {kind}, n_bytes long, n_removed long, n_spans long,"
                        f" kept {'string' if as_text else 'binary'}"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; ``n_chars``, if
    there is such a column, follows the new text."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text = F.when(F.col("n_removed") == 0, F.col("doc.text")).otherwise(F.col("kept"))
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "int"))}
    return cut_repeats(packed, as_text=True).select(
        *[new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return cut_repeats(docs.select(F.struct("doc_id", "text").alias("doc"))).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
