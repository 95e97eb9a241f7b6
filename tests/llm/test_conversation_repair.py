"""Conversation repair against trying every edit, and on made-up chat turns with faults in them."""

import hashlib
import random
import re

import pytest

from strata.llm import conversation_repair
from strata.llm.conversation_repair import Turn, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost long, digest string"


def every_edit(turns):
    """The cheapest repair among all, starting from deleting everything."""
    best = 4 * len(turns), "D" * len(turns)

    def extend(at, roles, cost, audit, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                extend(at, roles + role, cost + 3, audit + "I", inserted + 1)
        if at < len(turns):
            turn = turns[at]
            extend(at + 1, roles, cost + 4, audit + "D", 0)
            if not turn.must_go:
                cost += 3 * turn.truncated
                extend(at + 1, roles + turn.initial, cost, audit + "K", 0)
                for role in "ua":
                    extend(at + 1, roles + role, cost + 3, audit + "R", 0)

    extend(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("stretch", [2, 16])
def test_search_finds_the_cheapest_and_first_repair(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    draw = random.Random(stretch)
    for _ in range(300):
        turns = [Turn(draw.choice("suuaaax"), draw.random() < .3, draw.random() < .3) for _ in range(draw.randrange(5))]
        search = conversation_repair._Search()
        for turn in turns:
            search.add(turn)
        assert search.finish() == cheapest_edits(turns) == every_edit(turns), turns


@pytest.fixture(scope="module")
def repaired(spark):
    # Made-up chat turns with deliberate faults.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        2: [(0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", " \n"), (5, "assistant", "Yes? ")],
        3: [(None, None, "Who am I?"), (2, "assistant", "cut o")],
        4: [(None, "tool", None)],
        5: [(i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"Line {i}.") for i in range(1000)],
        None: [(0, "user", "long " * 40_000 + "."), (1, "assistant", "Fine.")],
    }
    rows = [(conv, *turn, 9, "x") for conv, turns in chats.items() for turn in turns]
    repairs, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (6,)], "conv_id long"))
    return {r.conv_id: tuple(r)[1:] for r in repairs.collect()}, turns.orderBy("conv_id", "position").collect()


def test_faults_and_edits(repaired):
    repairs, _ = repaired
    assert repairs == {
        #  gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 2, 8, "KDDK"),
        3: (0, 0, 0, 1, 1, 6, "RK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        5: (0, 0, 0, 0, 0, 0, "K" * 1000),
        6: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_turns_follow_the_edits(repaired):
    _, turns = repaired
    by_chat = {}
    for t in turns:
        lines = by_chat.setdefault(t.conv_id, [])
        lines.append(f"{t.role}:{t.text}")
        assert t.position == len(lines) and t.checksum == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert by_chat[2] == ["user:Hi.", "assistant:Yes? "]
    assert by_chat[3] == ["user:Who am I?", "assistant:cut o"]
    assert len(by_chat[5]) == 1000 and set(by_chat) == {1, 2, 3, 5, None}


def test_an_empty_table(spark):
    repairs, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repairs.count() == turns.count() == 0
