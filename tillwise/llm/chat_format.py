"""Chat transcripts for training, rebuilt from an event log.

The log of a chat service holds what happened, not what was said last: replies
arrive in pieces, messages are edited, replies are regenerated.  Events are
partitioned by conversation, sorted by sequence number and folded:

- ``delta`` adds its text to the message,
- ``edit`` replaces the message's text,
- ``regenerate`` starts the message anew (with its text, if any),
- ``delete`` takes the message out; a later event on it brings it back.

Messages stand in the order of their first event.  The final messages are
rendered with marked turns.  Marks inside a text are escaped, so a text can
never end its own turn, and reading a transcript back gives every text as it
was.  The loss mask lists the spans of the assistant's texts.

Null texts are empty, a null role is an empty role, events without a
conversation form one of their own, and of equal sequence numbers the order is
by message, kind and text.  Unknown kinds of event are refused.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
COLUMNS = ["conv_id", "seq", "message", "kind", "role", "text"]
#: A mark's opening, with the backslashes that escape it.
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    """``text`` without marks: each ``<|`` gets one more backslash inside."""
    return _OPENING.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold(events: Iterable[tuple[object, str, str | None, str | None]]) -> list[tuple[str, str]]:
    """Role and text of the final messages, from events in order (message,
    kind, role, text)."""
    messages: dict[object, tuple[str, list[str]] | None] = {}
    for message, kind, role, text in events:
        known = messages.get(message)
        if kind == "delete":
            messages[message] = None
        elif kind == "delta" and known:
            known[1].append(text or "")
        elif kind in ("delta", "edit", "regenerate"):
            messages[message] = (role if role is not None else known[0] if known else "", [text or ""])
        else:
            raise ValueError(f"unknown kind of event: {kind}")
    return [(m[0], "".join(m[1])) for m in messages.values() if m]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The transcript and the spans (in code points) that count for the loss."""
    parts: list[str] = []
    spans, at = [], 0
    for role, text in messages:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_back(transcript: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a transcript."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(transcript)]


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    kinds = [pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    done, held = [], 0
    for conv_id, events in groupby(rows, key=itemgetter(0)):
        transcript, spans = render(fold(e[1:] for e in events))
        done.append((conv_id, transcript, spans))
        held += len(transcript)
        if held > 4_000_000:
            yield _batch(done, kinds)
            done, held = [], 0
    if done:
        yield _batch(done, kinds)


def _batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["conv_id", "formatted", "loss_spans"])


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id``, the transcript ``formatted`` and its ``loss_spans`` for each
    conversation in an event log with the columns :data:`COLUMNS`."""
    return (events.select(*COLUMNS).repartition("conv_id")
            .sortWithinPartitions("conv_id", "seq", "message", "kind", "text")
            .select("conv_id", "message", "kind", "role", "text")
            .mapInArrow(_rendered, "conv_id long, formatted string,"
                                   " loss_spans array<struct<start: long, end: long>>"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, transcript, spans in zip(*(c.to_pylist() for c in batch.columns)):
            turns = read_back(transcript)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            learned = "".join(unescape(transcript[s["start"]:s["end"]]) for s in spans)
            rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(transcript)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)], names)


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what the transcripts say when read back:
    all turns (role, newline, text, newline), and the texts under the loss mask."""
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long,"
                  " loss_sha256 string, formatted_chars long")
