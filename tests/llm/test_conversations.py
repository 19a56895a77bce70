"""Conversation repair against trying every edit; all turns are made up for the tests."""

import itertools
import random
import re

from rigledger.llm.conversations import cheapest_repair, fault, repair


def every_repair(turns, inserts=2):
    """The least (cost, audit) over all ways to edit the turns with up to `inserts` inserted ones."""
    best = None
    choices = [["D"] if wrong in ("blank", "duplicate") else ["D", "Ru", "Ra", *(["K"] if role else [])] for role, _, wrong in turns]
    for edits in itertools.product(*choices):
        for n in range(inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                for roles in itertools.product("ua", repeat=n):
                    audit, initials, cost = "", "", 5 * n
                    for i in range(len(turns) + 1):
                        for place, role in zip(places, roles):
                            if place == i:
                                audit, initials = audit + "I", initials + role
                        if i < len(turns):
                            role, _, wrong = turns[i]
                            audit += edits[i][0]
                            cost += {"D": 2, "K": 0, "R": 1}[edits[i][0]] + (5 if wrong == "truncated" and edits[i] != "D" else 0)
                            initials += "" if edits[i] == "D" else role[:1] if edits[i] == "K" else edits[i][1]
                    if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                        best = cost, audit, initials
    return best


def test_cheapest_of_all_edits():
    rng = random.Random(5)
    for _ in range(150):
        turns = [(rng.choice(["user", "assistant", "system", "tool", " ", ""]), f"t{i}", rng.choice([None, None, None, "truncated", "blank", "duplicate"]))
                 for i in range(rng.randrange(6))]
        cost, audit, repaired = cheapest_repair(turns)
        assert (cost, audit, "".join(role[0] for role, _ in repaired)) == every_repair(turns)


def test_long_conversations_end():
    turns = [("user", f"t{i}", None) for i in range(3000)]
    cost, audit, repaired = cheapest_repair(turns)
    assert (cost, len(audit), len(repaired)) == (1500, 3000, 3000)


def test_first_faults():
    assert [fault(*x) for x in (("", True), ("\n\t ", False), ("Yes.", True), ("Yes. \n", False), ("Yes", False), ("Yes. ", False))] == [
        "blank", "blank", "duplicate", None, "truncated", "truncated"]
