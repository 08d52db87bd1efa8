"""Conversation repair equals trying all edits; nulls, copies and empty conversations have defined results."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def every_repair(turns):
    """Cost and letters of every series of edits with up to three inserted turns at each place that gives a sound conversation."""
    inserts = [s for n in range(4) for s in product("ua", repeat=n)]
    choices = [inserts]
    for initial, must_go, cut in turns:
        edits = [("D", "", 3)]
        if not must_go:
            edits += [("K", initial, cut), ("R", "u", 2 + cut), ("R", "a", 2 + cut)]
        choices += [edits, inserts]
    for some in product(*choices):
        letters, roles, cost = "", "", 0
        for at, edit in enumerate(some):
            if at % 2:
                letters, roles, cost = letters + edit[0], roles + (edit[1] or ("" if edit[0] == "D" else "?")), cost + edit[2]
            else:
                letters, roles, cost = letters + "I" * len(edit), roles + "".join(edit), cost + 2 * len(edit)
        if re.fullmatch("(s?(ua)+)?", roles):
            yield cost, letters


turn = st.tuples(st.sampled_from(["s", "u", "a", "x", ""]), st.booleans(), st.booleans())


@settings(max_examples=60, deadline=None)
@given(st.lists(turn, max_size=2))
def test_cheapest_edits_equal_trying_all(turns):
    assert c.cheapest_edits(turns) == min(every_repair(turns))


def test_long_conversations():
    sound = [("u", False, False), ("a", False, False)] * 1000
    assert c.cheapest_edits(sound) == (0, "K" * 2000)
    assert c.cheapest_edits(sound[:-1]) == (2, "K" * 1999 + "I")
    assert c.cheapest_edits([("u", False, True)] * 3) == (7, "DKR")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_and_repaired_turns(spark):
    # Made-up chat turns: a repeated one, an empty one, one cut short, a null role and a lost number.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 1, "user", "Hello?", "y"), (1, 3, "assistant", "I am", None),
        (2, None, None, "Who?", "x"), (2, 5, "assistant", None, "x"), (2, 6, "assistant", "Me!", "x"),
        (None, 0, "user", " \t\n", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (1,)], "conv_id long")

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = [
        (1, 1, 0, 1, 1, 1, 4, "KKDK", sha("system:Be kind.\nuser:Hello?\nassistant:I am")),
        (2, 0, 1, 0, 0, 2, 5, "RDK", sha("user:Who?\nassistant:Me!")),
        (3, 0, 0, 0, 0, 0, 0, "", sha("")),
        (None, 0, 1, 0, 0, 0, 3, "D", sha("")),
    ]
    assert rows_of(c.conversation_reports(turns, ids)) == sorted(want, key=repr)
    assert rows_of(c.conversation_reports(turns)) == sorted((w for w in want if w[0] != 3), key=repr)
    repaired = [r for r in rows_of(c.repair_conversations(turns)) if r[0] == 2]
    assert repaired == [(2, 0, "R", None, "user", "Who?"), (2, 1, "K", 6, "assistant", "Me!")]
    assert c.conversation_reports(turns.limit(0)).collect() == []
    assert rows_of(c.conversation_reports(turns.union(turns).where("conv_id = 2")))[0][7] == "RDDDKD"
