"""Conversation repair against an exhaustive search, with turns made up for the test."""

import hashlib
import random
import re

import pytest

from tripflow.llm import conversation_repair as cr

TURNS = "conv_id bigint, turn bigint, role string, text string, note string"


def by_levels(turns):
    """The cheapest edits, found by following every edit from every state: a plain
    relaxation that keeps the least cost and audit of each state until nothing improves."""
    best = {(0, ""): (0, "")}
    changed = True
    while changed:
        changed = False
        for (i, last), (cost, audit) in list(best.items()):
            steps = []
            for role, needs in (("s", ("",)), ("u", ("", "s", "a")), ("a", ("u",))):
                if last not in needs:
                    continue
                if role != "s":
                    steps.append((3, "I", i, role))
                if i < len(turns):
                    own, must_go, cut_off = turns[i]
                    if not must_go and own == role:
                        steps.append((3 * cut_off, "K", i + 1, role))
                    if not must_go and role != "s":
                        steps.append((3 + 3 * cut_off, "R", i + 1, role))
            if i < len(turns):
                steps.append((4, "D", i + 1, last))
            for extra, letter, j, new in steps:
                found = (cost + extra, audit + letter)
                if len(found[1]) <= 3 * len(turns) + 3 and found < best.get((j, new), (10 ** 9, "")):
                    best[j, new] = found
                    changed = True
    return min(best[len(turns), last] for last in ("", "a") if (len(turns), last) in best)


@pytest.mark.parametrize("stretch", [1, 3, 64])
def test_plan_is_the_cheapest_and_least(monkeypatch, stretch):
    monkeypatch.setattr(cr, "STRETCH", stretch)
    draw = random.Random(7)
    for _ in range(400):
        turns = [(draw.choice("suuaat "), draw.random() < 0.2, draw.random() < 0.25)
                 for _ in range(draw.randrange(9))]
        cost, audit = cr.plan(turns)
        assert (cost, audit) == by_levels(turns), turns
        roles = "".join(r[0] for r, _ in cr.repaired(audit, iter([(r, "") for r, _, _ in turns])))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversations_take_little_more():
    turns = [("u", False, False), ("a", False, True), ("a", True, False)] * 20_000
    cost, audit = cr.plan(turns)
    assert cost == 7 * 20_000 and audit == "KKD" * 20_000


def test_faults_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be brief.", None), (1, 1, "user", "Hi!", "x"), (1, 3, "assistant", "Yes.", None),
        (2, 5, "user", "  ", None), (2, 6, "user", "What", None), (2, 6, "user", "What", None),
        (3, None, None, None, None), (3, None, "assistant", "Hm.", None),
        (None, 2, "user", "Who?", None),
        (2 ** 60 + 1, 2 ** 60 + 1, "user", "Long. " * 3000, None),
        (2 ** 60 + 1, 2 ** 60 + 2, "assistant", "", None)]
    got = {r.conv_id: r for r in cr.repair(spark.createDataFrame(rows, TURNS)).collect()}
    digest = lambda said: hashlib.sha256(said.encode()).hexdigest()
    assert len(got) == 5
    assert got[1][1:] == (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hi!\nassistant:Yes."))
    # A cut-off turn costs 3 more to keep, as much as an inserted answer, so deleting it wins.
    assert got[2][1:] == (0, 1, 1, 1, 2, 12, "DDD", digest(""))
    assert got[3][1:5] == (0, 1, 0, 0) and got[3].audit == "DIK"
    assert got[None].audit == "KI" and got[None].repaired_sha256 == digest("user:Who?\nassistant:")
    assert got[2 ** 60 + 1][1:8] == (0, 1, 0, 0, 0, 7, "KDI")
    assert cr.repair(spark.createDataFrame([], TURNS)).count() == 0
