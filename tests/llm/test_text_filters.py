"""Quality rules, classifier, near duplicates and repeated passages, against
brute force on small rows with nulls, ties and repeats."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tillwise import session
from tillwise.llm import ngram_join, quality_classifier, quality_rules, repeated_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, doc string"


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéö") for _ in range(rng.randint(2, 6)))
    texts = [None, "", " \n\t ", "one two", "One  TWO", "a b c d", "x" * 60]
    base = [[word() for _ in range(rng.randint(30, 200))] for _ in range(12)]
    for words in base:
        texts.append(" ".join(words))
        for edits in (1, 2, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    shared = " ".join(base[0][:12])
    texts += [f"{word()} {word()} {shared} {word()}" for _ in range(6)]
    texts += [texts[10], texts[10], "so so " * 40, "line one\nline two\nline one\n\n" * 8]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, "k", "d") for i, t in enumerate(texts)]
    return rows + [rows[12], (None, texts[9], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = corpus()
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
                for g in group}
    expected = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, ngram_join.near_duplicates(docs).collect())) == expected
    assert any(r[0] != r[2] for r in expected)


def test_one_of_each_group_stays(docs):
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = {tuple(r) for r in ngram_join.near_duplicates(docs).select("doc_id", "component_id").collect()}
    assert {r["doc_id"] for r in kept.collect()} == {a for a, b in groups if a == b}


def test_common_passage_does_not_hide_links(spark, monkeypatch):
    """With blocks of two holders most values are compared across many blocks."""
    monkeypatch.setattr(ngram_join, "HOLDERS", 2)
    rows = spark.createDataFrame(corpus(), SCHEMA)
    found = Counter(map(tuple, ngram_join.near_duplicates(rows).collect()))
    monkeypatch.undo()
    assert found == Counter(map(tuple, ngram_join.near_duplicates(rows).collect()))


def near_copies(edits, n=150):
    """Made-up copies of one text, a few words of each replaced."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(9999)}" for _ in range(150)]
    texts = []
    for i in range(n):
        copy = list(base)
        for k in range(edits):
            copy[rng.randrange(150)] = f"n{i}x{k}"
        texts.append(" ".join(copy))
    return texts


def test_close_pairs_are_found_without_a_leader():
    """Sketches of 64-bit integers with the sign bit set count like all others."""
    sets = list(ngram_join.shingle_sets(pa.array(near_copies(1))))
    linked = {(i, j) for i in range(0, 150, 2) for j in [i + 1]
              if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert len(linked) == 75
    rows = teams([i // 2 for i in range(150)], sets)
    assert sum(len(found) for found in ngram_join._ties(iter([rows[:31], rows[31:]]))) == 75


def test_large_group_of_near_copies_gives_few_pairs():
    sets = list(ngram_join.shingle_sets(pa.array(near_copies(1))))
    assert sum(len(found) for found in ngram_join._ties(iter([teams([7] * 150, sets)]))) == 149


def teams(team, sets):
    nodes = pa.array([ngram_join.set_id(s) for s in sets])
    return pa.RecordBatch.from_arrays(
        [pa.array(team), pa.array([-1] * len(sets)), nodes, nodes, pa.array([len(s) for s in sets]),
         pa.array([ngram_join.bit_sketch(s) for s in sets], pa.list_(pa.int64())),
         pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
        ["team", "side", "node", "root", "size", "sketch", "shingles"])


def test_sketches_of_unlike_lengths_are_compared():
    rng = np.random.default_rng(4)
    one = np.unique(rng.integers(1, 2**63, 1100).astype(np.uint64))
    a, b = ngram_join.bit_sketch(one), ngram_join.bit_sketch(one[:1000])
    assert len(a) == 2 * len(b)
    apart = ngram_join.bits_apart(np.r_[a, b].view(np.uint64), np.array([len(a), len(b)]), np.array([0]), np.array([1]))
    assert 80 < apart[0] <= 100


def test_sketch_blocks_meet_for_every_similar_pair():
    rng = np.random.default_rng(3)
    for size in (4, 5, 9, 40, 333):
        for _ in range(20):
            one = rng.integers(1, 2**63, size).astype(np.uint64)
            gone = size // 9  # the rest are in both: similarity of 0.8 or more
            two = np.r_[one[gone:], rng.integers(1, 2**63, gone).astype(np.uint64)]
            if 100 * (size - gone) >= 80 * (size + gone):
                agree = np.intersect1d(ngram_join.block_keys(np.sort(one)), ngram_join.block_keys(np.sort(two)))
                assert len(agree) >= ngram_join.AGREE


def test_repeats_equal_brute_force(docs):
    rows = corpus()
    first = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49 if doc_id is not None else 0):
            first[data[i:i + 50]] = min(doc_id, first.get(data[i:i + 50], doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49 if doc_id is not None else 0):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[doc_id, len(data), sum(gone), spans, left] += 1
    packed = docs.selectExpr("struct(doc_id, text) AS doc")
    found = repeated_text.cut_repeats(packed).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert Counter((*r[:4], bytes(r[4])) for r in found.collect()) == expected
    assert sum(r[2] for r in expected) > 0


def test_suffixes_are_in_order():
    text = np.frombuffer(b"banana\0bandana\0aaaab\0", np.uint8)
    order = repeated_text.suffix_order(text)
    suffixes = [text[i:].tobytes() for i in order]
    assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)


def test_removed_passages_leave_valid_text(docs):
    left = repeated_text.remove_repeats(docs)
    assert left.columns == docs.columns
    assert all(r["n_chars"] == len(r["text"]) for r in left.collect() if r["text"] is not None)


def test_rule_counts_equal_brute_force(docs):
    counted = quality_rules.rule_counts(docs, docs["text"], [docs["doc_id"]]).collect()
    expected = Counter()
    for doc_id, text, *_ in corpus():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                 len(lines) - len(set(lines)), len(covered)] += 1
    assert Counter(map(tuple, counted)) == expected


def test_a_bad_host_loses_all_its_documents(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good, "fine") for i in range(40)] + [(100 + i, "few words", "bad") for i in range(40)]
    rows += [(200, good, "bad"), (201, "few", "fine"), (202, good, None), (203, good, "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(40), 202, 203}


def test_verdicts_are_stored_without_the_texts(spark, scratch, monkeypatch):
    rng = random.Random(3)
    rows = [(i, " ".join(f"{rng.getrandbits(64):x}" for _ in range(2000)), "x") for i in range(30)]
    docs = spark.createDataFrame(rows + [(30, "few words", "x")], "doc_id long, text string, source string")
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: scratch)
    assert quality_rules.filter_documents(docs).count() == 30
    stored = sum(p.stat().st_size for p in Path(scratch).rglob("*.parquet"))
    assert 0 < stored < sum(len(r[1]) for r in rows) / 5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_join.near_duplicates(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert quality_rules.filter_documents(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.drop_poor_documents(empty, labels).count() == 0


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioust") for _ in range(rng.randint(2, 7)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(5, 80))]
        rows.append((i, " ".join(words if i % 3 else [w + "###" for w in words]), int(i % 3 > 0), "x"))
    docs = spark.createDataFrame(rows + [(1000, None, 1, "x"), (None, "", 0, "x")],
                                 "doc_id long, text string, quality int, score string")
    kept = quality_classifier.drop_poor_documents(
        docs.select("doc_id", "text", "score"), docs.select("doc_id", "quality"))
    assert kept.columns == ["doc_id", "text", "score"]
    ids = {r["doc_id"] for r in kept.collect()}
    held = {r["doc_id"] for r in docs.filter(quality_classifier.held_out(docs["doc_id"])).collect()}
    right = [(i in ids) == bool(q) for i, _, q, _ in rows if i in held]
    assert len(right) > 50 and np.mean(right) > 0.95


@pytest.mark.parametrize("one, other", [
    ("a reading of it", "a sleeping of it"), ("今日は天気がいいです", "明日は天気がいいです"), ("x" * 50 + "y" * 50, "z" * 50 + "y" * 50)])
def test_quality_features_read_whole_words(one, other):
    vectors = np.random.default_rng(1).normal(size=(quality_classifier.FORMS, quality_classifier.WIDTH))
    first, second, again = quality_classifier.pooled(pa.array([one, other, one]), vectors)
    assert not np.allclose(first, second) and np.allclose(first, again)


def test_one_row_stays_of_rows_that_share_an_id(spark):
    text, other = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, text, "a"), (1, text, "b"), (1, text, "b"), (1, other, "a"), (None, "no id at all here", "a"),
            (None, "no id at all here", "a"), (2, other, "a"), (3, "alone in its own small group", "a"), (4, "", "a"), (4, "", "a")]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(1, text), (1, other), (None, rows[4][1]), (3, rows[7][1]), (4, ""), (4, "")])


def test_stages_keep_columns_of_any_name(spark):
    names = ["source", "y", "kept_id", "kept_node", "island", "doc", "score", "id"]
    rows = [(i, f"a short text about thing number {i % 3} and no more", *map(str, range(len(names)))) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    for kept in (quality_classifier.drop_poor_documents(docs, labels), quality_rules.filter_documents(docs),
                 ngram_join.keep_one_of_each(docs), repeated_text.remove_repeats(docs)):
        assert kept.columns == docs.columns
        assert all(tuple(r)[2:] == tuple(map(str, range(len(names)))) for r in kept.collect())
