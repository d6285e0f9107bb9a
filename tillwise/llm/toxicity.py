"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first: letters of other scripts that look like Latin ones,
digits that stand for letters and invisible characters no longer hide a word.
The lexicon is learned from labelled texts: a beginning enters it when it is
used in toxic texts more often than chance explains, and weighs the logarithm of
how much more often.  An Aho-Corasick automaton finds all entries in one pass.
Harmless phrases that hold an entry (:data:`EXCEPTIONS`) are found along with
them and take its weight back.  The sum of weights, divided by the length of the
text, becomes a probability by a fitted logistic curve.

At most :data:`SAMPLE_ROWS` labelled rows are learned from, picked by a hash of
their id; every row is scored on its whole text and on nothing else.  Null and
blank texts hold no entry and get the score of any text without one.  Without
usable labels, or with labels of one class only, every score is the share of
toxic labels (0 without any).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.quality_classifier import held_out
from tillwise.session import materialize
from tillwise.sources.tables import read_table

SAMPLE_ROWS = 10_000
#: Rows with at least this score count as toxic.
THRESHOLD = 0.5
#: Lengths of word beginnings that may enter the lexicon.
SHORTEST, LONGEST = 3, 12
#: Chance findings to expect in a whole lexicon.
FALSE_ENTRIES = 0.01
#: Words added to the length of each text, so that one word in a short text is
#: weaker evidence than the same share of a long one.
EXTRA_WORDS = 20

#: Harmless phrases that hold a word often used to insult.
EXCEPTIONS = (
    "trash can", "trash bag", "trash bin", "trash collection", "clown fish", "clown shoes", "rodeo clown",
    "pond scum", "soap scum", "sore loser", "stupid question", "the idiot by dostoevsky")
#: Cyrillic and Greek letters with the Latin ones they look like.
LOOKALIKES = dict(zip("аеорсухіјѕԁһквмнтгαοντικρυχβεη", "aeopcyxijsdhkbmhtraovtikpuxben"))
#: Digits and signs written for letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
#: Characters that do not show: soft hyphen, zero-width spaces and joiners.
INVISIBLE = dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff", "")
FULL_WIDTH = {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
_FOLDED = str.maketrans(LOOKALIKES | SUBSTITUTES | INVISIBLE | FULL_WIDTH)
_BETWEEN = re.compile(r"[\W_]+")


def _plain(text: str) -> str:
    return _BETWEEN.sub(" ", text.lower().translate(_FOLDED))


#: The same for texts in Latin-1, byte by byte, which is much faster.
_HIDDEN = b"\xad"
_LATIN = "".join(_plain(chr(i)) or " " for i in range(256)).encode("latin-1")


def fold(text: str | None) -> str:
    """The words of a text in plain letters, with a space before and after each."""
    try:
        plain = (text or "").encode("latin-1").translate(_LATIN, _HIDDEN).decode("latin-1")
    except UnicodeEncodeError:
        plain = _plain(text)
    return f" {' '.join(plain.split())} "


@dataclass
class Lexicon:
    """Weighted word beginnings and the curve that turns weight into a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 0.0
    offset: float = -30.0

    def densities(self, texts: Iterable[str | None]) -> np.ndarray:
        """The logarithm of one plus the weight found per hundred words."""
        finder = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            finder.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            finder.add_word(fold(phrase), (len(fold(phrase)), None))
        finder.make_automaton()
        return np.array([self._density(fold(t), finder) for t in texts])

    def _density(self, text: str, finder: ahocorasick.Automaton) -> float:
        found, excused = [], []
        if len(finder):
            for end, (size, weight) in finder.iter(text):
                if weight is None:
                    excused.append((end + 1 - size, end))
                else:
                    found.append((end + 1 - size, weight))
        total, before = 0.0, None
        for start, weight in found:
            if any(a <= start < b for a, b in excused):
                before = None
                continue
            word = text[start:text.index(" ", start + 1)]
            # A word said over and over counts once.
            total += weight * (word != before)
            before = word
        return float(np.log1p(100 * total / (text.count(" ") - 1 + EXTRA_WORDS)))

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.densities(texts) + self.offset, -30, 30)))


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts use each word."""
    for batch in batches:
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("y").to_pylist()):
            counts[toxic].update(set(fold(text).split()))
        words = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts]],
            ["word", "clean", "toxic"])


def choose_entries(uses: list[tuple[str, int, int]], clean: int, toxic: int, choices: int) -> dict[str, float]:
    """Weights of the beginnings that mark toxic texts.

    ``uses`` lists beginnings with their uses in ``clean`` and ``toxic`` texts;
    ``choices`` is how many there were to choose from.  Of entries that begin
    alike, the one that explains most stays, written out as far as nearly all
    its toxic uses go.
    """
    share, ranked = toxic / (clean + toxic), []
    for word, c, t in uses:
        part = t / (c + t)
        # Chernoff's bound on finding so many toxic uses by chance.
        surprise = (c + t) * (part * np.log(part / share) + (1 - part) * np.log(max(1 - part, 1e-12) / (1 - share)))
        if part > share and surprise > np.log(choices / FALSE_ENTRIES):
            weight = float(np.log((t + 0.5) / toxic * clean / (c + 0.5)))
            ranked.append((-t * weight, word, weight))
    chosen: dict[str, float] = {}
    for _, word, weight in sorted(ranked):
        if not any(word.startswith(w) or w.startswith(word) for w in chosen):
            chosen[word] = weight
    toxic_uses = {word: t for word, _, t in uses}
    longer: dict[str, str] = {}
    for word in sorted(toxic_uses, key=len):
        entry = next((word[:n] for n in range(1, len(word) + 1) if word[:n] in chosen), None)
        if entry and toxic_uses[word] >= 0.9 * toxic_uses[entry]:
            longer[entry] = word
    return {longer[entry]: weight for entry, weight in chosen.items()}


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method."""
    design, at = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        # A weak pull towards zero keeps the curve finite when classes part cleanly.
        slope = design.T @ (p - y) + 1e-3 * at
        at -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn from the labelled rows of ``docs`` that are not held out.

    Labels that are null or that disagree for one id are left out.
    """
    known = (labels.filter("doc_id is not null and toxic in (0, 1)").filter(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("toxic").alias("y"), F.max("toxic").alias("y2"))
             .filter("y = y2").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
             .select(F.col("doc_id").alias("labelled"), F.col("y").cast("int").alias("y")))
    sample = materialize(
        docs.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "y")
        .dropDuplicates(["doc_id"]).repartition(16, "doc_id"), "labelled")
    words = materialize(sample.select("text", "y").mapInArrow(_uses, "word string, clean long, toxic long")
                        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "word-uses")
    total = words.agg(F.coalesce(F.sum("clean"), F.lit(0)).alias("clean"),
                      F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    kinds = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    if len(kinds) < 2 or not total["clean"] or not total["toxic"]:
        share = np.clip(kinds.get(1, 0) / max(1, sum(kinds.values())), 1e-9, 1 - 1e-9)
        return Lexicon({}, exceptions, 0.0, float(np.log(share / (1 - share))))
    beginnings = words.select(
        F.explode(F.expr(f"transform(sequence({SHORTEST}, greatest({SHORTEST}, least({LONGEST}, length(word)))), "
                         "n -> left(word, n))")).alias("word"), "clean", "toxic") \
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    choices = beginnings.count()
    often = beginnings.filter(F.col("toxic") * total["clean"] > 2 * F.col("clean") * total["toxic"]) \
        .filter("toxic > 2 and length(word) >= " + str(SHORTEST))
    lexicon = Lexicon(choose_entries([tuple(r) for r in often.collect()], total["clean"], total["toxic"], choices),
                      exceptions)

    def densities(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("y"), pa.array(lexicon.densities(batch.column("text").to_pylist()))], ["y", "x"])

    rows = sorted(sample.select("text", "y").mapInArrow(densities, "y int, x double").collect())
    lexicon.slope, lexicon.offset = _fit_curve(np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows]))
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The other columns of ``docs`` in the struct ``doc``, with the ``score``
    of its ``text``."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    kind = packed.schema["doc"].dataType.simpleString()

    def scored(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(lexicon.scores(batch.column("text").to_pylist()), pa.float64())],
                ["doc", "score"])

    return packed.mapInArrow(scored, f"doc {kind}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and prediction for every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = fit(docs, read_table(spark, data_dir, "labels"))
    return score(docs, lexicon).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
