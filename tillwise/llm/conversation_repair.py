"""Repair of chat conversations whose turns were lost, emptied or mixed up.

A well-formed conversation is empty, or an optional system turn followed by
pairs of user and assistant turns.  The cheapest edits that make one are found
on a lattice of rows and roles: every path from its start to its end keeps,
re-labels or deletes each row and may insert empty turns.  Two searches, one
from each end, meet in the middle; all crossings of the least cost are finished,
and of the cheapest paths the one whose edits come first in the alphabet counts.

Rows are ordered by turn (null first), then role and text.  Null roles and
texts count as one space.  A blank row, or one whose role and text an earlier
row of the conversation has, must be deleted.  A text that does not end in
``.``, ``!`` or ``?`` is truncated: it may stay, at a price.  Roles count by
their first letter.  Rows without a conversation form one of their own; other
columns are ignored.

Texts stay in Spark: the search sees one letter per row, so the memory of a task
grows with the number of turns of its longest conversation, not with their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import materialize

BLANKS = " \t\n\v\f\r"
KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: What the last turn was: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow each of them, by first letter of the role.
FOLLOWS = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (NONE, ASSISTANT)
ROLE = {USER: "user", ASSISTANT: "assistant"}


def _next_turn(last: int) -> int:
    """The turn that a new label or an inserted row becomes."""
    return ASSISTANT if last == USER else USER


def _row_edges(code: str) -> list[tuple[int, str, int, int]]:
    """Edges over one row: last turn, edit, cost, last turn afterwards.

    ``code`` is the first letter of the role, in upper case if the text is
    truncated, or ``-`` for a row that must go.
    """
    edges = [(last, DELETE, COST[DELETE], last) for last in FOLLOWS]
    if code != "-":
        extra = TRUNCATED_COST * code.isupper()
        for last, allowed in FOLLOWS.items():
            edges.append((last, RELABEL, COST[RELABEL] + extra, _next_turn(last)))
            if code.lower() in allowed:
                edges.append((last, KEEP, COST[KEEP] + extra, allowed[code.lower()]))
    return edges


CODES = "suaxSUAX-"
_INSERTS = [(last, INSERT, COST[INSERT], _next_turn(last)) for last in FOLLOWS]
#: Edges by node kind: out[code][last] and into[code][last], as (edit, cost, other end).
_OUT = {c: [[(e, w, b) for a, e, w, b in edges if a == q] for q in FOLLOWS]
        for c, edges in [*((c, _row_edges(c)) for c in CODES), (INSERT, _INSERTS)]}
_INTO = {c: [[(w, a) for a, _, w, b in edges if b == q] for q in FOLLOWS]
         for c, edges in [*((c, _row_edges(c)) for c in CODES), (INSERT, _INSERTS)]}
_FAR = 1 << 60


def cheapest_edits(codes: str) -> list[tuple[str, int, int]]:
    """The edits (letter, cost, turn it leaves) that repair rows with ``codes``."""
    n = len(codes)
    # Node 4 * i + q: the first i rows are done and the last turn is q.
    ahead, behind = [_FAR] * (4 * n + 4), [_FAR] * (4 * n + 4)
    ahead[0] = 0
    front, back = [(0, 0)], []
    for last in ENDS:
        behind[4 * n + last] = 0
        back.append((0, 4 * n + last))
    best = behind[0]
    while front and back and front[0][0] + back[0][0] <= best:
        if front[0][0] <= back[0][0]:
            cost, node = heappop(front)
            if cost > ahead[node]:
                continue
            i, q = divmod(node, 4)
            near = [(w, 4 * i + b) for _, w, b in _OUT[INSERT][q]]
            if i < n:
                near += [(w, 4 * i + 4 + b) for _, w, b in _OUT[codes[i]][q]]
            heap, known, other = front, ahead, behind
        else:
            cost, node = heappop(back)
            if cost > behind[node]:
                continue
            i, q = divmod(node, 4)
            near = [(w, 4 * i + a) for w, a in _INTO[INSERT][q]]
            if i:
                near += [(w, 4 * i - 4 + a) for w, a in _INTO[codes[i - 1]][q]]
            heap, known, other = back, behind, ahead
        for w, at in near:
            if cost + w < known[at]:
                known[at] = cost + w
                heappush(heap, (cost + w, at))
                best = min(best, cost + w + other[at])
    # From every crossing of the least cost back to the start: what is left to pay.
    open_nodes = [v for v in range(4 * n + 4) if ahead[v] + behind[v] == best]
    seen = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        i, q = divmod(node, 4)
        near = [(w, 4 * i + a) for w, a in _INTO[INSERT][q]]
        if i:
            near += [(w, 4 * i - 4 + a) for w, a in _INTO[codes[i - 1]][q]]
        for w, at in near:
            if at not in seen and ahead[at] + w == ahead[node]:
                behind[at] = best - ahead[at]
                seen.add(at)
                open_nodes.append(at)
    edits, i, q = [], 0, NONE
    while i < n or q not in ENDS:
        left = behind[4 * i + q]
        ways = [(e, w, i, b) for e, w, b in _OUT[INSERT][q] if w + behind[4 * i + b] == left]
        if i < n:
            ways += [(e, w, i + 1, b) for e, w, b in _OUT[codes[i]][q] if w + behind[4 * i + 4 + b] == left]
        edit, w, i, q = min(ways)
        edits.append((edit, w, q))
    return edits


def checked_rows(rows: DataFrame) -> DataFrame:
    """Rows with their ``position`` in the conversation, their first ``fault``
    (``blank``, ``duplicate``, ``truncated`` or null) and whether their role may
    not follow the one before (``illegal``)."""
    space = F.lit(" ")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    in_turn = Window.partitionBy("conv_id").orderBy(*order)
    alike = Window.partitionBy("conv_id", "role", "digest").orderBy("position")
    said = F.rtrim("text", F.lit(BLANKS))
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(in_turn), F.left("role", F.lit(1)))
    return (rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
            .withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
            .withColumn("position", F.row_number().over(in_turn))
            .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
            .withColumn("copy", F.row_number().over(alike))
            .withColumn("fault", F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
            .drop("digest", "copy"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    names = ["conv_id", "step", "position", "edit", "cost", "new_role"]
    done: list[tuple] = []
    for conv_id, found in groupby(rows, key=itemgetter(0)):
        position = 0
        for step, (edit, cost, turn) in enumerate(cheapest_edits("".join(code for _, code in found))):
            position += edit != INSERT
            done.append((conv_id, step, None if edit == INSERT else position, edit, cost,
                         ROLE[turn] if edit in (INSERT, RELABEL) else None))
            if len(done) == 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
                done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)


def repair(checked: DataFrame) -> DataFrame:
    """The edits of each conversation in order (``step``), with the ``role`` and
    ``text`` that they leave; both are null for deleted rows.

    Takes the result of :func:`checked_rows`.
    """
    letter = F.left("role", F.lit(1))
    known = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-") \
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    edits = (checked.select("conv_id", "position", code.alias("code")).repartition("conv_id")
             .sortWithinPartitions("conv_id", "position").select("conv_id", "code")
             .mapInArrow(_edits, "conv_id long, step long, position long, edit string, cost long, new_role string"))
    texts = checked.select(F.col("conv_id").alias("c"), F.col("position").alias("p"), "role", "text")
    gone, new = F.col("edit") == DELETE, F.col("edit") == INSERT
    return edits.join(texts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("position") == F.col("p")), "left").select(
        "conv_id", "step", "edit", "cost",
        F.when(~gone, F.coalesce("new_role", "role")).alias("role"),
        F.when(new, "").when(~gone, F.col("text")).alias("text"))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    done = []
    for conv_id, steps in groupby(rows, key=itemgetter(0)):
        audit, total, digest, separator = [], 0, hashlib.sha256(), ""
        for _, edit, cost, role, text in steps:
            audit.append(edit)
            total += cost
            if role is not None:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        done.append((conv_id, total, "".join(audit), digest.hexdigest()))
        if len(done) == 5_000:
            yield _summary_batch(done)
            done = []
    if done:
        yield _summary_batch(done)


def _summary_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["conv_id", "cost", "audit", "repaired_sha256"])


def repair_report(rows: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, roles that may not
    follow each other, and the cost, letters and digest of the repair.

    The digest is that of ``role:text`` per repaired turn, joined by newlines.
    """
    checked = materialize(checked_rows(rows), "checked-turns")
    faults = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    repaired = (repair(checked).repartition("conv_id").sortWithinPartitions("conv_id", "step")
                .select("conv_id", "edit", "cost", "role", "text")
                .mapInArrow(_summaries, "conv_id long, cost long, audit string, repaired_sha256 string")
                .withColumnRenamed("conv_id", "c"))
    return faults.join(repaired, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")
