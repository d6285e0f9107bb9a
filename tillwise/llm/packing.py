"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences, with what is left
over as their first piece; only those first pieces and the shorter documents
need packing.  A grouping genetic algorithm does that on islands of bounded
size, each a Spark group with a share of the pieces:

- an individual is a whole layout; it starts from best fit, longest first;
- crossover takes well-filled sequences of one parent over whole, drops the
  other parent's sequences that hold the same pieces, and best-fits the pieces
  this displaces;
- between two epochs the make-up of each island's full sequences (their
  lengths) moves on to the next island, which rebuilds them from its own pieces;
- at the end, poorly filled sequences of several islands are packed anew
  together, in groups of bounded size.

Null texts are empty; every document ends with one separator token, so even
those give a piece.  Repeated rows are packed each, and texts are read whole
however long they are.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tillwise.llm.hashing import slices
from tillwise.session import materialize
from tillwise.sources.tables import read_table

CAPACITY = 1024
SEPARATOR = 2
ISLAND_PIECES = 20_000
POPULATION = 4
GENERATIONS = 8
#: Full sequences per island whose make-up moves on.
ELITE = 500
#: Sequences with at least this much room are packed again at the end.
POOR_ROOM = 32
#: The string of the vocabulary's special token, and how many blanks in a row the
#: fast encoder can't split.
SPECIAL, LONG_BLANKS = "<|endoftext|>", 5_000
_BLANKS = re.compile(r"\s{%d}" % LONG_BLANKS)

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks the file lists, without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def full_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary with its special tokens."""
    return Tokenizer.from_file(path)


def document_ids(text: str, folder: str) -> np.ndarray:
    """Token ids of a text.  Strings of special tokens become those tokens."""
    if SPECIAL in text or len(text) > LONG_BLANKS and _BLANKS.search(text):
        found = full_tokenizer(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False)
        return np.array(found.ids, np.uint32)
    # Several times as fast, with the same ids where neither case applies.
    return byte_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode_to_numpy(text, disallowed_special=())


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``), none longer than a
    sequence: ``piece``, its ``start`` in the document, ``length``, a CRC-32 of
    its ids and, if asked for, the ``ids``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for at, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(document_ids(text or "", folder), SEPARATOR).astype("<u4")
                    ends = list(range(len(ids), 0, -CAPACITY))[::-1]
                    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                        some = ids[start:end]
                        rows.append((at, piece, start, len(some), zlib.crc32(some.tobytes()),
                                     some.astype(np.int32) if with_ids else None))
                columns = list(zip(*rows))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["piece", "start", "length", "ids_crc32", "ids"]
                n = 5 if with_ids else 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(columns[0])),
                     *[pa.array(c, k) for c, k in zip(columns[1:n + 1], kinds)]], ["doc_id", *names[:n]])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids)


class Layout:
    """An individual: the sequence of every piece, and the room in each."""

    def __init__(self, lengths: list[int], of: np.ndarray, room: list[int]):
        self.lengths, self.of, self.room = lengths, of, room

    def place(self, pieces: list[int]) -> Layout:
        """Best-fit ``pieces``, longest first."""
        by_room: list[list[int]] = [[] for _ in range(CAPACITY + 1)]
        some = 0  # bit r: there is a sequence with room r
        for sequence, room in enumerate(self.room):
            if room:
                by_room[room].append(sequence)
                some |= 1 << room
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[piece]
            if fits := some >> length:
                room = length + (fits & -fits).bit_length() - 1
                sequence = by_room[room].pop()
                if not by_room[room]:
                    some ^= 1 << room
            else:
                room, sequence = CAPACITY, len(self.room)
                self.room.append(room)
            self.of[piece] = sequence
            room -= length
            self.room[sequence] = room
            if room:
                by_room[room].append(sequence)
                some |= 1 << room
        return self

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first, then room gathered in few of them."""
        return -len(self.room), sum(r * r for r in self.room)


def best_fit(lengths: list[int]) -> Layout:
    return Layout(lengths, np.full(len(lengths), -1), []).place(list(range(len(lengths))))


def inject(sequences: np.ndarray, giver: Layout, taker: Layout) -> Layout:
    """``taker`` with the given ``sequences`` of ``giver`` taken over whole."""
    taken = np.isin(giver.of, sequences)
    broken = np.zeros(len(taker.room), bool)
    broken[taker.of[taken]] = True
    stays = ~taken & ~broken[taker.of]
    number = np.cumsum(~broken) - 1
    of = np.full(len(taken), -1)
    of[stays] = number[taker.of[stays]]
    base = int((~broken).sum())
    order = np.full(len(giver.room), -1)
    order[sequences] = np.arange(len(sequences))
    of[taken] = base + order[giver.of[taken]]
    room = [r for r, gone in zip(taker.room, broken) if not gone]
    room += [giver.room[s] for s in sequences]
    return Layout(giver.lengths, of, room).place(np.flatnonzero(~taken & ~stays).tolist())


def rebuilt(lengths: list[int], make_ups: list[list[int]]) -> Layout:
    """A layout that starts from full sequences with the given lengths, as far
    as there are such pieces."""
    left = defaultdict(list)
    for piece, length in enumerate(lengths):
        left[length].append(piece)
    layout = Layout(lengths, np.full(len(lengths), -1), [])
    for make_up in make_ups:
        chosen = []
        for length in make_up:
            if not left[length]:
                break
            chosen.append(left[length].pop())
        if len(chosen) < len(make_up):
            for piece in chosen:
                left[lengths[piece]].append(piece)
            continue
        layout.of[chosen] = len(layout.room)
        layout.room.append(CAPACITY - sum(make_up))
    return layout.place(np.flatnonzero(layout.of < 0).tolist())


def evolve(lengths: list[int], started: list[Layout], seed: int) -> Layout:
    """The best layout after some generations, or once no better one exists."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // CAPACITY)
    people = sorted(started, key=Layout.fitness)
    while len(people) < POPULATION and len(people[-1].room) > least:
        # A newcomer keeps a random half of the best layout's sequences.
        best = people[-1]
        gone = rng.random(len(best.room)) < 0.5
        kept = np.flatnonzero(~gone)
        number = np.cumsum(~gone) - 1
        loose = gone[best.of]
        newcomer = Layout(lengths, np.where(loose, -1, number[best.of]), [best.room[s] for s in kept])
        pieces = np.flatnonzero(loose)
        half = rng.random(len(pieces)) < 0.5
        people.insert(0, newcomer.place(pieces[half].tolist()).place(pieces[~half].tolist()))
    people.sort(key=Layout.fitness)
    for _ in range(GENERATIONS):
        if len(people[-1].room) <= least or len(people) < 2:
            break
        one, two = rng.choice(len(people), 2, replace=False)
        room = np.array(people[one].room)
        full = np.flatnonzero(room <= np.quantile(room, 0.5))
        child = inject(full[rng.random(len(full)) < 0.7], people[one], people[two])
        if child.fitness() > people[0].fitness():
            people[0] = child
            people.sort(key=Layout.fitness)
    return people[-1]


def _laid_out(table: pa.Table, of: np.ndarray, group: int) -> pa.Table:
    """``table`` by sequence, with their numbers and the pieces' offsets."""
    order = np.argsort(of, kind="stable")
    lengths = table.column("length").to_numpy()[order]
    ends = np.cumsum(lengths)
    first = np.flatnonzero(np.r_[True, np.diff(of[order]) > 0])
    begins = np.repeat((ends - lengths)[first], np.diff(np.r_[first, len(order)]))
    for name in ("sequence_id", "offset", "room"):
        if name in table.column_names:
            table = table.drop_columns([name])
    room = np.bincount(of, table.column("length").to_numpy())
    return (table.take(pa.array(order))
            .append_column("sequence_id", pa.array((group << 32) + of[order]))
            .append_column("offset", pa.array(ends - lengths - begins))
            .append_column("room", pa.array(CAPACITY - room[of[order]].astype(np.int64))))


def _pack(table: pa.Table, group: int, make_ups: list[list[int]] | None = None) -> pa.Table:
    lengths = table.column("length").to_numpy()
    own = lengths.tolist()
    started = [best_fit(own)]
    if make_ups is not None:
        _, of_piece = np.unique(table.column("sequence_id").to_numpy(), return_inverse=True)
        room = CAPACITY - np.bincount(of_piece, lengths).astype(int)
        started = [Layout(own, of_piece, room.tolist()), rebuilt(own, make_ups)]
    return _laid_out(table, evolve(own, started, group).of, group)


def pack(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    :data:`CAPACITY`; other columns are kept.

    Pieces that fill a sequence need no partner.  The others are dealt to islands
    of about :data:`ISLAND_PIECES`, whatever their lengths.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = materialize(pieces.select(*[F.col(f"`{c}`") for c in columns]), "pieces")
    alone = pieces.filter(F.col("length") == CAPACITY).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    loose = pieces.filter(F.col("length") < CAPACITY)
    islands = max(1, -(-loose.count() // ISLAND_PIECES))
    keys = [F.col(f"`{c}`") for c in columns if c != "ids"]
    items = loose.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                         F.col("length").cast("long").alias("length"),
                         F.pmod(F.xxhash64(*keys), F.lit(islands)).alias("island"))
    kind = StructType(items.schema.fields + [StructField(c, LongType()) for c in ("sequence_id", "offset", "room")])
    laid = materialize(items.groupBy("island").applyInArrow(
        lambda key, table: _pack(table, key[0].as_py()), kind), "packed")
    if islands > 1:
        full = (laid.filter("room = 0").groupBy("island", "sequence_id")
                .agg(F.sort_array(F.collect_list("length")).alias("make_up")).filter("size(make_up) > 1"))
        order = Window.partitionBy("island").orderBy(F.size("make_up"), "make_up", "sequence_id")
        moved = (full.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= ELITE)
                 .select(((F.col("island") + 1) % islands).alias("island"), "make_up"))
        laid = materialize(laid.groupBy("island").cogroup(moved.groupBy("island")).applyInArrow(
            lambda key, table, elite: _pack(table, key[0].as_py(), elite.column("make_up").to_pylist()),
            kind), "packed")
        # Poorly filled sequences of several islands are packed together, in groups
        # no larger than a few islands.
        poor = laid.filter(F.col("room") >= POOR_ROOM)
        groups = max(1, -(-poor.count() // (4 * ISLAND_PIECES)))
        poor = poor.withColumn("island", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)) + islands)
        laid = laid.filter(F.col("room") < POOR_ROOM).unionByName(poor.groupBy("island").applyInArrow(
            lambda key, table: _pack(table, key[0].as_py()), kind))
    return laid.select("row.*", "sequence_id", "offset").unionByName(alone)


def token_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its token ``ids``, from packed pieces that
    carry theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of ``documents`` lies in the training sequences."""
    return pack(token_pieces(read_table(spark, data_dir, "documents")))
