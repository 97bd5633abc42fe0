"""Conversation repair against trying all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.conversations import Turn, cheapest_edits, lower_bounds, repair_report, repair_script

SCHEMA = "conv_id long, turn int, role string, text string, step string, place int, fault string"
OPENINGS = ("", "s")


def by_trying(turns: list[Turn]) -> tuple[int, str]:
    """The cheapest edits, found by trying every choice for the rows and every sound result."""
    best = None
    for kinds in product("DKR", repeat=len(turns)):
        kept = [(t, k) for t, k in zip(turns, kinds) if k != "D"]
        if any(t.fault in ("blank", "duplicate") for t, _ in kept):
            continue
        cost = sum({"D": 2, "K": 0, "R": 1}[k] for k in kinds) + 5 * sum(t.fault is not None for t, _ in kept)
        for opening, pairs in product(OPENINGS, range(len(turns) + 1)):
            result = opening + "ua" * pairs
            if opening and not pairs or len(result) < len(kept):
                continue
            for audit in placed(turns, kinds, result):
                total = cost + 5 * audit.count("I"), audit
                best = min(best or total, total)
    return best


def placed(turns, kinds, result) -> set[str]:
    """All audits by which the rows that stay, and inserted turns, give ``result``."""
    if not result:
        return {"".join(kinds)} if set(kinds) <= {"D"} else set()
    found = {"I" + rest for rest in placed(turns, kinds, result[1:])} if result[0] in "ua" else set()
    if kinds:
        kind, fits = kinds[0], kinds[0] == "K" and turns[0].initial == result[0] or kinds[0] == "R" and result[0] in "ua"
        if kind == "D" or fits:
            found |= {kind + rest for rest in placed(turns[1:], kinds[1:], result if kind == "D" else result[1:])}
    return found


turn = st.builds(Turn, st.sampled_from(["s", "u", "a", "t", ""]), st.sampled_from([None, None, None, "blank", "duplicate", "truncated"]))


@settings(max_examples=150, deadline=None)
@given(st.lists(turn, max_size=4))
def test_edits_are_the_cheapest(turns):
    assert cheapest_edits(turns) == by_trying(turns)
    assert lower_bounds(turns)[0][""] <= cheapest_edits(turns)[0]


def test_long_conversations_take_few_steps():
    turns = [Turn("usaa"[i % 4], (None, None, "blank", "truncated", None)[i % 5]) for i in range(30000)]
    cost, audit = cheapest_edits(turns)
    assert len(audit.replace("I", "")) == len(turns) and cost > 10000


@pytest.fixture(scope="module")
def rows(spark):
    more = ("x", 1, "y")
    return spark.createDataFrame([
        (1, 0, "system", "Be kind.", *more), (1, 1, "user", "Hello?", *more), (1, 3, "assistant", "Hi!", *more),
        (2, 5, "assistant", "First.", *more), (2, None, "user", "No number.", *more), (2, 7, "user", " \n", *more), (2, 8, "user", None, *more),
        (3, 1, None, "Who says so?", *more), (3, 2, "", "And this?", *more),
        (4, 1, "user", "Same.", *more), (4, 1, "user", "Same.", *more), (4, 2, "assistant", "cut off", *more),
        (5, 0, "assistant", "Long. " * 50000, *more), (None, 0, "user", "Nobody's.", *more), (None, 1, "assistant", "Right.", *more),
    ], SCHEMA)


def test_script_and_report(rows):
    script = repair_script(rows)
    steps: dict = {}
    for r in script.collect():
        assert r.step == len(steps.setdefault(r.conv_id, [])) + 1
        steps[r.conv_id].append((r.edit, r.fault, r.new_role))
    assert steps[1] == [("keep", None, "system"), ("keep", None, "user"), ("keep", None, "assistant")]
    assert steps[2] == [("keep", None, "user"), ("keep", None, "assistant"), ("delete", "blank", None), ("delete", "blank", None)]
    assert steps[3] == [("rerole", None, "user"), ("rerole", None, "assistant")]
    assert steps[4] == [("delete", None, None), ("delete", "duplicate", None), ("delete", "truncated", None)]
    assert steps[5] == [("delete", None, None)]
    assert steps[None] == [("keep", None, "user"), ("keep", None, "assistant")]
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(script).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\nassistant:Hi!")),
        2: (1, 2, 0, 0, 1, 4, "KKDD", digest("user:No number.\nassistant:First.")),
        3: (0, 0, 0, 0, 1, 2, "RR", digest("user:Who says so?\nassistant:And this?")),
        4: (0, 0, 1, 1, 1, 6, "DDD", digest("")), 5: (0, 0, 0, 0, 0, 2, "D", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Nobody's.\nassistant:Right.")),
    }


def test_inserted_turns_have_no_text(spark):
    said = [(1, i, role, f"Part {i}.") for i, role in enumerate(("user", "assistant", "user", "user", "assistant", "user"))]
    script = repair_script(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).where("edit = 'insert'")
    assert all(r.text == "" and r.role is None and r.turn is None and r.conv_id == 1 for r in script.collect())


def test_no_rows(rows):
    script = repair_script(rows.where("conv_id = 99"))
    assert script.count() == 0 and repair_report(script).count() == 0
