"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text is a row of marked words, and no piece reaches over the start of one, so
a word has the same pieces wherever it stands.  Each task therefore encodes
every distinct word once.  It sorts new words, which lays them out as a trie in
depth-first order, and walks it: the forward state at a character (best last
piece, and its score) depends only on the characters before it, so words take
over the states of the prefix that they share with the word before.

Unigram models pick the path with the highest sum of scores.  In a byte-pair
model merging decides, not a sum: a path is open only where merging two pieces'
characters gives just these two pieces, and one path stays open.

Texts are normalised by the model's own rules.  Null and empty texts have no
pieces.  Characters outside the vocabulary become byte pieces, or the unknown
piece in models without those.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.hashing import slices
from tillwise.sources.tables import read_table

MARK = "▁"
UNIGRAM = 1
#: Words that a task remembers; it starts anew beyond that.
REMEMBERED = 1_000_000
WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


def _field(message: bytes, wanted: int) -> int | bytes | None:
    """The last value of a field in a serialised protocol buffer."""
    at, found = 0, None

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            value: int | bytes = varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            value = message[at:at + size]
            at += size
        if number == wanted:
            found = value
    return found


class Pieces:
    """A model's vocabulary, and the words encoded with it so far."""

    def __init__(self, path: str):
        self.processor = model = sentencepiece.SentencePieceProcessor(model_file=path)
        trainer = _field(model.serialized_model_proto(), 2) or b""
        self.unigram = (_field(trainer, 3) or UNIGRAM) == UNIGRAM
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.names = [model.id_to_piece(i) for i in range(size)]
        #: Stands for no piece: at the start of a word, and for characters that
        #: are none.
        self.none = model.unk_id()
        self.names[self.none] = ""
        #: Score, encoded id and id of each piece; None for what pieces only
        #: begin with.
        self.lattice: dict[str, tuple[float, bytes, int] | None] = {
            piece[:n]: None for piece in self.ids for n in range(1, len(piece))}
        self.lattice |= {piece: (self.scores[piece], np.int32(i).tobytes(), i) for piece, i in self.ids.items()}
        self.outside = min(self.scores.values(), default=0.0) - 10, b"", self.none
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.content = [b""] * size
        for piece, i in self.ids.items():
            self.content[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            self.content[i] = bytes([byte])
        self.content[model.unk_id()] = " ⁇ ".encode()
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces of this model reach over the start of a word")
        self.words: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}
        self.merges: dict[str, tuple[float, str, str] | None] = {}

    def _merge(self, piece: str) -> tuple[float, str, str] | None:
        """When byte-pair merging makes a piece, and from which two; None if it
        ends in other pieces.  Single characters are there from the start."""
        if piece not in self.merges:
            parts, last = list(piece), (-math.inf, "", "")
            while len(parts) > 1:
                rank, at = min((-self.scores.get(a + b, -math.inf), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == math.inf:
                    break
                last = rank, parts[at], parts[at + 1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.merges[piece] = last if len(parts) == 1 else None
        return self.merges[piece]

    def _open(self, pair: int) -> bool:
        """Whether merging leaves two pieces (numbers in ``pair``) as they are.

        Goes back in time: the piece made last is taken apart again, and at no
        stage may the two parts at the border have been merged before that.
        """
        left, right = (self.names[n] for n in divmod(pair, len(self.names)))
        one, two = self._merge(left), self._merge(right)
        apart = two is not None and (one is not None or not left)
        limit, again = math.inf, False
        while apart and left:
            rank = -self.scores.get(left + right, -math.inf)
            if rank < limit or rank == limit < math.inf and again:
                apart = False
            elif one[0] > two[0]:
                limit, again, left = one[0], False, one[2]
                one = self._merge(left)
            elif two[1]:
                limit, again, right = two[0], True, two[1]
                two = self._merge(right)
            else:
                break
        self.apart[pair] = apart
        return apart

    def learn(self, words: list[str]) -> None:
        """Encode new words; ``words`` is sorted."""
        # Forward states by number of characters: last piece, score, ids so far,
        # and where pieces that go on may have begun.
        last, score, code, begun = [self.none], [0.0], [b""], [[0]]
        before = ""
        lattice, unigram, apart, size = self.lattice, self.unigram, self.apart, len(self.names)
        if len(apart) > 4 * REMEMBERED:
            apart.clear()
        for word in words:
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:], score[same + 1:], code[same + 1:], begun[same + 1:]
            for end in range(same + 1, len(word) + 1):
                best, best_start, best_score = None, -1, -1e300
                going = []
                for start in begun[end - 1]:
                    own = lattice.get(word[start:end], 0)
                    if own == 0:  # no piece begins like this
                        if start < end - 1:
                            continue
                        own = self.outside
                    else:
                        going.append(start)
                        if own is None:
                            if start < end - 1:
                                continue
                            own = self.outside
                    if unigram:
                        if score[start] + own[0] > best_score:
                            best, best_start, best_score = own, start, score[start] + own[0]
                    elif best_start < 0:
                        if own is self.outside or last[start] == self.none and start:
                            best, best_start = own, start
                        else:
                            pair = last[start] * size + own[2]
                            if apart[pair] if pair in apart else self._open(pair):
                                best, best_start = own, start
                going.append(end)
                last.append(best[2])
                score.append(best_score)
                begun.append(going)
                code.append(code[best_start] + (
                    best[1] or self._outside(best_start > 0 and last[best_start] == self.none, word[end - 1])))
            self.words[word] = code[len(word)]
            before = word

    def _outside(self, again: bool, character: str) -> bytes:
        """Ids of a character that is no piece: its bytes, or one unknown piece
        for all such characters in a row."""
        if self.bytes:
            return np.array([self.bytes[b] for b in character.encode()], np.int32).tobytes()
        if again:
            return b""
        return np.int32(self.processor.unk_id()).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        split = [WORDS.findall(text) for text in self.processor.normalize(texts)]
        new = set().union(*split).difference(self.words) if split else set()
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = set().union(*split)
        self.learn(sorted(new))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that marks its first word."""
        text = b"".join(map(self.content.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and piece ``ids`` for each row (``doc_id``, ``text``), and
    whether decoding them gives the text again (``restored``)."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = pieces.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                restored = [pieces.decode(i) == text for i, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array(restored)], ["doc_id", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>, restored boolean")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``doc_id`` and ``ids``; null ids
    give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            texts = [pieces.decode(np.array(ids or [], np.int32)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every row of ``documents``."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), model)
