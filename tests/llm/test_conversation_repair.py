"""Conversation repair against an exhaustive recursion. All turns are made up for the tests."""

import random
import re
from functools import lru_cache

import pytest

from forgepulse.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cheapest(turns, start=""):
    """Least ``(cost, letters)`` over every way to edit ``turns`` (role initial and fault), tried one by one."""
    @lru_cache(None)
    def rest(i, last, inserted):
        options = []
        if i == len(turns) and last in ("", "a"):
            options.append((0, ""))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if inserted < 3:
            options += [(3 + c, "I" + w) for role in following if role != "s" for c, w in rest(i, role, inserted + 1)]
        if i < len(turns):
            initial, fault = turns[i]
            options += [(4 + c, "D" + w) for c, w in rest(i + 1, last, 0)]
            if fault != "b":
                more = 3 if fault == "t" else 0
                if initial in following:
                    options += [(more + c, "K" + w) for c, w in rest(i + 1, initial, 0)]
                options += [(3 + more + c, "R" + w) for role in following if role != "s"
                            for c, w in rest(i + 1, role, 0)]
        return [min(options)] if options else []

    return rest(0, start, 0)[0]


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 13])
def test_cheapest_edits_equal_exhaustive_search(length):
    rng = random.Random(length)
    for _ in range(150):
        turns = [(rng.choice("suuuaaa-x"), rng.choice("...tb")) for _ in range(length)]
        text = "".join(map("".join, turns))
        expected = cheapest(tuple(turns))
        assert repair.cheapest_edits(text, repair.NOTHING, repair.SOUND_ENDS, True) == expected
        for size in (1, 3):
            cuts = range(0, len(turns), size)
            pieces = [repair.piece_ways(text[2 * i:2 * (i + size)], i == 0, i + size >= len(turns)) for i in cuts]
            if pieces:
                assert repair.join_pieces(pieces) == expected


def repaired(spark, rows, schema=SCHEMA):
    conversations = spark.createDataFrame(rows, schema)
    plans = repair.repair_plans(conversations)
    texts = {}
    for row in repair.repaired_turns(conversations, plans).collect():
        texts.setdefault(row["conv_id"], []).append((row["turn"], row["role"], row["text"]))
    return {row["conv_id"]: row for row in plans.collect()}, texts


def test_faults_and_repairs_by_hand(spark):
    plans, texts = repaired(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 4, "assistant", "Because \n"),
        (3, 0, "assistant", "Hello."),
        (4, 0, "user", "\t\n"), (4, 1, None, None),
        (None, None, "user", "No id!"), (None, 3, "assistant", "Yes!"),
    ])
    assert [plans[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [
        0, 0, 0, 0, 0, 0, "KKK"]
    assert [plans[2][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [
        3, 0, 1, 1, 1, 7, "KDK"]
    assert texts[2] == [(0, "user", "Why?"), (1, "assistant", "Because \n")]
    assert (plans[3]["cost"], plans[3]["audit"]) == (3, "IK") and texts[3] == [(0, "user", ""), (1, "assistant", "Hello.")]
    assert (plans[4]["blank"], plans[4]["cost"], plans[4]["audit"]) == (2, 8, "DD") and 4 not in texts
    assert (plans[None]["gaps"], plans[None]["audit"]) == (0, "KK") and len(texts[None]) == 2


def test_long_conversations_are_searched_in_pieces(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"turn {i}" + rng.choice([".", ".", ""])) for i in range(1500)]
    rows += [(8, 0, "user", "Long. " * 50_000), (8, 1, "assistant", "Yes.")]
    plans, texts = repaired(spark, rows)
    marks = tuple((role[0], "." if text.endswith(".") else "t") for c, _, role, text in rows if c == 7)
    reached = {"": (0, "")}
    for initial, fault in marks:  # cost only, turn by turn
        step = {}
        for last, (cost, _) in reached.items():
            for end, price in ways(last, initial, fault):
                step[end] = min(step.get(end, (1 << 40, "")), (cost + price, ""))
        reached = step
    assert plans[7]["cost"] == min(cost + (3 if last in "su" and last else 0) for last, (cost, _) in reached.items())
    assert re.fullmatch("(ua)+", "".join(role[0] for _, role, _ in texts[7]))
    assert plans[8]["audit"] == "KK"


def ways(last, initial, fault):
    """Role reached and cost of one turn, after at most two inserts."""
    inserted = {last: 0}
    for _ in range(2):
        for role, cost in list(inserted.items()):
            inserted.setdefault("a" if role == "u" else "u", cost + 3)
    for role, cost in inserted.items():
        yield role, cost + 4
        due = "a" if role == "u" else "u"
        yield due, cost + (0 if initial == due else 3) + (3 if fault == "t" else 0)


def test_no_conversations_and_other_columns(spark):
    assert repaired(spark, []) == ({}, {})
    plans, _ = repaired(spark, [(1, 0, "user", "Hi.", 5, "x"), (1, 1, "assistant", "Ho.", 5, "x")],
                        SCHEMA + ", place int, audit string")
    assert plans[1]["audit"] == "KK"
