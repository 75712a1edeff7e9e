"""Conversation repairs against a plain search over whole conversations.

All turns are made up for the test.
"""

import hashlib
import random

import pytest

from boxstar.llm import conversations
from boxstar.llm.conversations import repair_conversations

ROWS = "conv_id long, turn long, role string, text string, dropped boolean, cost int"
ROLES = {"u": "user", "a": "assistant"}


def expected(rows):
    """Every figure of one conversation, by trying all edits from its last row backwards."""
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    after = {"": (0, ""), "a": (0, "")}

    def inserted(best):
        for _ in range(4):
            for turn in ["", "s", "u", "a"]:
                then = "a" if turn == "u" else "u"
                if then in best:
                    more = best[then][0] + 3, "I" + best[then][1]
                    best[turn] = min(best.get(turn, more), more)
        return best

    after = inserted(after)
    for (_, role, _), fault in reversed(list(zip(rows, faults))):
        now = {}
        for turn in ["", "s", "u", "a"]:
            ways = [(after[turn][0] + 4, "D" + after[turn][1])] if turn in after else []
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                then = "a" if turn == "u" else "u"
                ways.append((after[then][0] + 3 + more, "R" + after[then][1]))
                if role[:1] == then or (turn == "" and role[:1] == "s"):
                    ways.append((after[role[:1]][0] + more, "K" + after[role[:1]][1]))
            if ways:
                now[turn] = min(ways)
        after = inserted(now)
    cost, audit = after[""]
    left, turn, lines = iter(rows), "", []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            turn = role[0] if edit == "K" else "a" if turn == "u" else "u"
            lines.append(f"{role if edit == 'K' else ROLES[turn]}:{text}")
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, length):
    roles = ["user", "assistant", "system", None, "", "umpire", "tool"]
    texts = ["Yes.", "No!", "Well", "So it is. ", "", " \n", None, "Why?", "é…", "a" * 5000 + "."]
    turns = rng.sample(range(2 * length), length)
    return [(rng.choice([t, t, t, t // 2, None]) if rng.random() < 0.3 else t,
             rng.choice(roles) if rng.random() < 0.4 else roles[t % 2],
             rng.choice(texts) if rng.random() < 0.4 else f"Turn {t}.") for t in turns]


@pytest.mark.parametrize("block", [2, 64])
def test_repairs_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(400):
        rows = made_up(rng, rng.choice([0, 1, 2, 3, 5, 9, 200]))
        want = expected(rows)
        repair = conversations.Repair(1)
        seen = set()
        for turn, role, text in sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                                       key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
            bare = text.strip(" \t\n\x0b\x0c\r")
            repair.add(turn, role, text, "blank" if not bare else "" if bare[-1] in ".!?" else "truncated",
                       (role, text) in seen)
            seen.add((role, text))
        assert repair.result()[1:] == want


def test_whole_table_with_odd_rows(spark):
    rng = random.Random(7)
    talks = {i: made_up(rng, rng.choice([1, 2, 4, 8, 300])) for i in range(40)} | {None: made_up(rng, 6)}
    frame = [(i, *row, None, 0) for i, rows in talks.items() for row in rows]
    frame += [(i, 500, "user", "This row is missing.", True, 0) for i in range(30, 50)]
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(frame, ROWS)).collect()}
    assert len(got) == 51
    for i, row in got.items():
        assert row == expected(talks.get(i, [])), i
    assert got[45] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], ROWS)).count() == 0
