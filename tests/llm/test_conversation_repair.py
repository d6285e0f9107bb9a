"""Conversation repair against every possible sequence of edits."""

import hashlib
import random
import re
from itertools import product

import pytest

from tillwise.llm import conversation_repair as R

# Made-up roles and faults: first letter of a role, upper case for a truncated
# text, "-" for a row that must be deleted.
CODES = "suaxSUAX-"


def every_repair(codes, inserts=2):
    """Cost, audit and roles of the best edits, by trying all of them."""
    best = None
    slots = [[("D", 2, "")] + ([] if c == "-" else
                               [("K", 5 * c.isupper(), c.lower()), ("R", 1 + 5 * c.isupper(), "u"),
                                ("R", 1 + 5 * c.isupper(), "a")]) for c in codes]
    gaps = [g for k in range(inserts + 1) for g in product("ua", repeat=k)]
    for rows in product(*slots):
        for extra in product(gaps, repeat=len(codes) + 1):
            if sum(map(len, extra)) > inserts:
                continue
            path = [("I", 5, r) for r in extra[0]]
            for row, more in zip(rows, extra[1:]):
                path += [row, *[("I", 5, r) for r in more]]
            roles = "".join(r for _, _, r in path)
            if re.fullmatch("(s?(ua)+)?", roles):
                found = sum(w for _, w, _ in path), "".join(e for e, _, _ in path), roles
                best = min(best or found, found)
    return best


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits_equal_brute_force(seed):
    rng = random.Random(seed)
    cases = ["".join(rng.choice(CODES) for _ in range(rng.randint(0, 3))) for _ in range(40)]
    for codes in cases:
        edits = R.cheapest_edits(codes)
        cost, audit, _ = every_repair(codes)
        assert (sum(w for _, w, _ in edits), "".join(e for e, _, _ in edits)) == (cost, audit), codes


def test_long_conversation_takes_linear_work():
    edits = R.cheapest_edits("s" + "ua" * 50_000 + "u")
    assert "".join(e for e, _, _ in edits) == "K" * 100_001 + "D"


def test_report(spark):
    # Turns made up for the test: lost, repeated, emptied and cut off.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello!"),
            (2, 0, "user", "What?"), (2, 1, "user", "It is."), (3, 0, "user", None), (3, None, None, " \n"),
            (4, 0, "user", "One."), (4, 1, "assistant", "cut off"), (5, None, "user", "Hm."), (5, None, "assistant", "Yes. \t")]
    chats = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    found = {r["conv_id"]: r.asDict() for r in R.repair_report(chats).collect()}
    sha = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    expected = {
        1: (2, 0, 1, 0, 1, 2, "KKDK", sha("system:Be kind.", "user:Hi.", "assistant:Hello!")),
        2: (0, 0, 0, 0, 1, 1, "KR", sha("user:What?", "assistant:It is.")),
        3: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        4: (0, 0, 0, 1, 0, 4, "DD", sha("")),
        # Turns without a number stand in order of role: the assistant speaks first.
        5: (0, 0, 0, 0, 0, 2, "RR", sha("user:Yes. \t", "assistant:Hm."))}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    for conv_id, values in expected.items():
        assert tuple(found[conv_id][n] for n in names) == values, conv_id


def test_no_rows(spark):
    assert R.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
