"""Toxicity scores: folding, the learned lexicon, exceptions, held-out rows."""

import random

import numpy as np
import pytest

from tillwise.llm import toxicity as T


@pytest.mark.parametrize("written", ["1d10t", "IDIOT!", "іdіоt", "ｉｄｉｏｔ", "id​iot", "_idiot_", "i­di0t?"])
def test_disguised_words_fold_alike(written):
    assert T.fold(written) == " idiot "
    # A letter outside Latin-1 takes the general way, with the same result.
    assert T.fold(written + " ж") == " idiot ж "


def test_exceptions_and_length():
    lexicon = T.Lexicon({"trash": 5.0, "clown": 5.0}, ("trash can",), 1.0, 0.0)
    none, one, harmless, both, repeated = lexicon.densities(
        ["a fine day", "you trash person", "the trash can there", "trash can trash", "trash trash trash"])
    assert none == harmless == 0 and one > 0 and both > 0
    assert repeated == one
    short, long = lexicon.densities(["you clown", "you clown" + " word" * 500])
    assert short > long > 0


def made_up_texts(n):
    """Texts of made-up words; every third has made-up insults in it."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioust") for _ in range(rng.randint(2, 7)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(10, 80))]
        if i % 3 == 0:
            for _ in range(1 + len(words) // 20):
                words.insert(rng.randrange(len(words)), rng.choice(["gr0mbly", "Grombler", "vexnik", "vеxnik!"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_rows(spark):
    rows = made_up_texts(900)
    docs = spark.createDataFrame(rows + [(1000, None, 1), (1001, "", 0), (1001, "", 0)],
                                 "doc_id long, text string, toxic int")
    lexicon = T.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert set(lexicon.weights) == {"grombl", "vexnik"}
    scored = T.score(docs.withColumnRenamed("toxic", "score"), lexicon).select("doc.*", T.F.col("score").alias("p"))
    held = scored.filter(T.held_out(T.F.col("doc_id")) & (T.F.col("doc_id") < 900)).collect()
    assert len(held) > 100 and np.mean([(r["p"] >= T.THRESHOLD) == bool(r["score"]) for r in held]) > 0.97
    blank = [r["p"] for r in scored.filter("doc_id >= 1000").collect()]
    assert len(blank) == 3 and max(blank) < T.THRESHOLD


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = T.fit(docs, labels)
    assert [r["score"] < 0.01 for r in T.score(docs, lexicon).collect()] == [True, True]
    assert T.score(docs.limit(0), lexicon).count() == 0
