"""Text quality scores from random-indexing word vectors and a small network.

Every word form owns a sparse random index vector.  Random indexing gives a
form the sum of the index vectors of the words found beside it, so forms used
alike get like vectors.  Words are told apart by all their bytes.  Their last
bytes are a second form, which lets words that were not seen in training share
what is known of words that end the same way.  A text is
pooled into the mean and the spread of its words' vectors, the share of words
that repeat the one before, and its length; a two-layer network, written in
numpy, turns that into a probability.  One temperature,
fitted on rows kept out of the training, calibrates it.

The vectors and the network are fitted on at most :data:`SAMPLE_ROWS` labelled
rows, chosen by a hash of their id; that bound holds whatever the size of the
tables.  Every row is scored on its whole text and on nothing else.  Null and
blank texts pool to zeros and get the score the network gives those.  If there
are no usable labels, or labels of one class only, every score is the share of
good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.graphs import version, without
from tillwise.llm.hashing import hash_spans, mix, slices, spaces, utf8
from tillwise.session import materialize
from tillwise.sources.tables import read_table

SAMPLE_ROWS = 10_000
#: Numbers of forms for whole words and, after those, for endings.
WORDS, ENDINGS = 1 << 16, 1 << 15
FORMS = WORDS + ENDINGS
WIDTH = 32
FEATURES = 2 * WIDTH + 2
HIDDEN = 32
ENDING_BYTES = 4
#: Longer words are cut into grams of so many characters.
LONG_BYTES, GRAM = 40, 3
#: Words with fewer neighbours in the training texts count as unseen.
COMMON_WORD = 100
#: Bytes of text that are pooled at a time; each takes about a hundred.
POOLED_BYTES = 400_000
#: Distinct words whose vectors are looked up at a time.
BLOCK = 20_000
#: Rows with a lower score count as poor.
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _character_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the overlapping runs of :data:`GRAM` characters in each span begin
    and end; a shorter span is one."""
    sizes = ends - starts
    span = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(span)) + (starts - np.cumsum(sizes) + sizes)[span]
    first_byte = (data[at] & 0xC0 != 0x80) | (at == starts[span])
    at, span = at[first_byte], span[first_byte]
    # The character after each gram, if the span goes on so far.
    after, last = np.full(len(at), -1), np.full(len(at), -1)
    after[:-GRAM], last[:1 - GRAM] = span[GRAM:], span[GRAM - 1:]
    stop = ends[span]
    inside = np.flatnonzero(after == span)
    stop[inside] = at[inside + GRAM]
    whole = (last == span) | (at == starts[span])
    return at[whole], stop[whole]


def word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The form of every word, that of its ending, and where each text's words
    begin.  Long words and those in scripts without spaces are cut into
    overlapping character grams, which count as words."""
    data, offsets = utf8(texts)
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~spaces(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    # First bytes of kana and Han characters, and first two of Thai and Lao.
    unspaced = (data >= 0xE3) & (data <= 0xE9)
    unspaced[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    seen = np.r_[0, np.cumsum(unspaced)]
    long = (ends - starts > LONG_BYTES) | (seen[ends] - seen[starts] > GRAM)
    if long.any():
        more = _character_grams(data, starts[long], ends[long])
        starts, ends = np.r_[starts[~long], more[0]], np.r_[ends[~long], more[1]]
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
    ending = np.zeros(len(ends), np.uint64)
    for i in range(1, ENDING_BYTES + 1):
        at = ends - i
        ending = ending * np.uint64(257) + np.where(
            at >= starts, data[np.maximum(at, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0))
    words = (hash_spans(data, starts, ends) % np.uint64(WORDS)).astype(np.int64)
    return words, WORDS + (mix(ending) % np.uint64(ENDINGS)).astype(np.int64), np.searchsorted(starts, offsets)


def index_vectors() -> np.ndarray:
    """A fixed random vector per form: four entries of plus or minus one."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((FORMS, WIDTH), np.float32)
    for _ in range(4):
        vectors[np.arange(FORMS), rng.integers(0, WIDTH, FORMS)] = rng.choice([-1, 1], FORMS)
    return vectors


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: the forms seen, and the summed index vectors and number
    of their neighbours.  The sums are whole numbers, exact in single precision."""
    index = index_vectors()
    sums, seen = np.zeros((FORMS, WIDTH)), np.zeros(FORMS)
    for batch in batches:
        for part in slices(batch, "text", POOLED_BYTES):
            words, endings, first = word_forms(part.column("text"))
            inside = np.ones(max(len(words) - 1, 0), bool)
            cut = first[(first > 0) & (first < len(words))]
            inside[cut - 1] = False
            left, right = slice(None, -1), slice(1, None)
            for one, other in ((left, right), (right, left)):
                beside = index[words[other][inside]]
                for forms in (words[one][inside], endings[one][inside]):
                    seen += np.bincount(forms, minlength=FORMS)
                    for d in range(WIDTH):
                        sums[:, d] += np.bincount(forms, beside[:, d], FORMS)
    forms = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array([part.tobytes()]) for part in (forms.astype(np.int32), sums[forms].astype(np.float32), seen[forms])],
        ["forms", "sums", "seen"])


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row of features per text: mean and spread of its words' vectors, share
    of words equal to the one before, and logarithm of the word count."""
    words, endings, first = word_forms(texts)
    forms = np.where(vectors.any(axis=1)[words], words, endings)
    out = np.zeros((len(first) - 1, FEATURES))
    count = np.diff(first)
    some = np.flatnonzero(count)
    if len(some):
        # Few distinct forms make up most words: weigh each by its count.
        text = np.repeat(np.arange(len(count)), count)
        pairs, times = np.unique(text * FORMS + forms, return_counts=True)
        sums = np.zeros((len(count), 2 * WIDTH))
        for at in range(0, len(pairs), BLOCK):
            which, form = np.divmod(pairs[at:at + BLOCK], FORMS)
            first_of = np.flatnonzero(np.r_[True, which[1:] != which[:-1]])
            found = vectors[form]
            weighted = found * times[at:at + BLOCK, None]
            sums[which[first_of]] += np.add.reduceat(np.hstack([weighted, weighted * found]), first_of)
        mean, square = np.hsplit(sums[some] / count[some, None], 2)
        same = np.r_[False, words[1:] == words[:-1]]
        same[first[some]] = False
        out[some] = np.column_stack([
            mean, np.sqrt(np.maximum(square - mean * mean, 0)),
            np.add.reduceat(same.astype(float), first[some]) / count[some], np.log1p(count[some])])
    return out


@dataclass
class Classifier:
    """Word vectors, the scaling of pooled texts, and the fitted network."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = (features - self.centre) / self.scale
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit_network(features: np.ndarray, y: np.ndarray, vectors: np.ndarray) -> Classifier:
    """Train on four fifths of the rows by Adam; the rest picks the best epoch
    and the temperature."""
    rng = np.random.default_rng(11)
    if len(y) == 0 or y.min() == y.max():
        share = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
        flat = [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))]
        return Classifier(vectors, np.zeros(FEATURES), np.ones(FEATURES), flat, 1.0)
    model = Classifier(vectors, features.mean(0), features.std(0) + 1e-6, [
        rng.normal(0, (2 / features.shape[1]) ** 0.5, (features.shape[1], HIDDEN)),
        np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())], 1.0)
    apart = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.ones(len(y), bool)
    train = np.flatnonzero(~apart) if len(y) >= 50 else np.arange(len(y))
    steps = [(np.zeros_like(p), np.zeros_like(p)) for p in model.layers]
    best, kept, t = np.inf, model.layers, 0
    for _ in range(60):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            t += 1
            w1, b1, w2, b2 = model.layers
            x = (features[rows] - model.centre) / model.scale
            h = np.maximum(x @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (h > 0)
            grads = [x.T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum()]
            moved = []
            for i, (p, g) in enumerate(zip(model.layers, grads)):
                m, v = 0.9 * steps[i][0] + 0.1 * g, 0.999 * steps[i][1] + 0.001 * g * g
                steps[i] = m, v
                moved.append(p - 0.003 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8))
            model.layers = moved
        now = _loss(model.logits(features[apart]), y[apart])
        if now < best:
            best, kept = now, model.layers
    model.layers = kept
    raw = model.logits(features[apart])
    model.temperature = float(min(np.geomspace(0.25, 8, 61), key=lambda s: _loss(raw / s, y[apart])))
    return model


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on the labelled rows of ``docs`` that are not held out.

    Labels that are null or that disagree for one id are left out.
    """
    docs = docs.select("doc_id", "text")
    known = (labels.filter("doc_id is not null and quality in (0, 1)").filter(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("y"), F.max("quality").alias("y2"))
             .filter("y = y2").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
             .select(F.col("doc_id").alias("labelled"), "y"))
    sample = materialize(
        docs.join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", "text", F.col("y").cast("double").alias("y"))
        .dropDuplicates(["doc_id"]).repartition(8, "doc_id"), "labelled")
    sums, seen = np.zeros((FORMS, WIDTH)), np.zeros(FORMS)
    for row in sample.select("text").mapInArrow(_neighbour_sums, "forms binary, sums binary, seen binary").toLocalIterator():
        forms = np.frombuffer(row["forms"], np.int32)
        sums[forms] += np.frombuffer(row["sums"], np.float32).reshape(-1, WIDTH)
        seen[forms] += np.frombuffer(row["seen"])
    # Forms that were never seen have no direction; common ones are damped.
    vectors = (sums / np.sqrt(seen + 1)[:, None]).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + np.float32(1e-3)
    # A word met a few times has a vector of those texts only; its ending knows more.
    vectors[:WORDS][seen[:WORDS] < COMMON_WORD] = 0

    def features(batches):
        for batch in batches:
            for part in slices(batch, "text", POOLED_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("y"),
                     pa.array([x.tobytes() for x in pooled(part.column("text"), vectors)])],
                    ["doc_id", "y", "x"])

    rows = sorted(sample.mapInArrow(features, "doc_id long, y double, x binary").collect())
    x = np.array([np.frombuffer(r["x"]) for r in rows]).reshape(-1, FEATURES)
    return fit_network(x, np.array([r["y"] for r in rows]), vectors)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """The struct column ``doc`` of ``docs`` with the score of its text, which is
    in the column ``text`` or, without one, in the struct."""
    kind = docs.schema["doc"].dataType.simpleString()

    def scored(batches):
        for batch in batches:
            if "text" not in batch.schema.names:
                batch = batch.append_column("text", pc.struct_field(batch.column("doc"), "text"))
            for part in slices(batch, "text", POOLED_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(model.scores(pooled(part.column("text"), model.vectors)))],
                    ["doc", "score"])

    return docs.mapInArrow(scored, f"doc {kind}, score double")


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of at least :data:`THRESHOLD`."""
    model = fit(docs, labels)
    scored = score(docs.select(F.struct("doc_id", version().alias("version")).alias("doc"), "text"), model)
    return without(docs, scored.filter(F.col("score") < THRESHOLD).select("doc.*"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and prediction for every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, data_dir, "labels"))
    return score(docs.select(F.struct("doc_id").alias("doc"), "text"), model).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
