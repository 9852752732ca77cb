"""Conversation repair against a search through all short enough edits. All turns are made up for the tests."""

import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from rentlake.llm.repair import cheapest_repair, repair_conversations

FAULTS = ("", "blank", "duplicate", "truncated")


def brute_force(rows):
    """The cheapest edits by trying every choice for every row, with up to two turns inserted at each place."""
    choices = []
    for initial, fault in rows:
        options = [("D", 3, "")]
        if fault in ("", "truncated"):
            extra = fault == "truncated"
            options += [("K", extra, initial), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        choices.append(options)
    inserts = [("I" * len(x), 2 * len(x), x) for x in ("", "u", "a", "ua", "au")]
    parts = [inserts]
    for options in choices:
        parts += [options, inserts]
    found = ((sum(p[1] for p in way), "".join(p[0] for p in way)) for way in product(*parts) if re.fullmatch(r"(s?(ua)+)?", "".join(p[2] for p in way)))
    return min(found)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from(FAULTS)), max_size=3))
def test_cheapest_edits(rows):
    assert cheapest_repair(tuple(rows))[:2] == brute_force(rows)


def test_long_conversation():
    rows = (("u", ""), ("a", "")) * 20_000 + (("u", ""),)
    cost, audit, _ = cheapest_repair(rows)
    assert cost == 2 and audit == "K" * 40_001 + "I"


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello"), (1, 6, "user", " \t"),
        (2, None, None, None), (2, 3, "tool", "Result."), (None, 1, "user", "Anyone?"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    one, two, none = got[1], got[2], got[None]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 1, 7, "KKDKD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")]
    assert (two.gaps, two.blank, two.illegal, two.cost, two.audit, two.repaired) == (0, 1, 1, 6, "DD", [])
    assert (none.cost, none.audit) == (2, "KI") and [tuple(t) for t in none.repaired] == [("user", "Anyone?"), ("assistant", "")]
    assert repair_conversations(table.limit(0)).count() == 0
