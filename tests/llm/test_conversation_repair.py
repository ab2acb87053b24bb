"""Conversation repair against an exhaustive search.  All turns are made up."""

import heapq
import itertools
import random

import pytest

from linkdex.llm.conversation_repair import cheapest_edits


def exhaustive(turns):
    """Least (cost, audit) by trying edits in that order, with no bound."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(queue)
        core = roles.removeprefix("s")
        if i == len(turns) and core == "ua" * (len(core) // 2) and (core or not roles):
            return cost, audit
        if core != ("ua" * len(core))[: len(core)] or len(roles) > len(turns) + 3:
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", i, roles + role))
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, roles))
            if turns[i] != "x":
                more = len(turns[i]) - 1
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + turns[i][0]))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", i + 1, roles + role))


@pytest.mark.parametrize("length", range(4))
def test_all_short_conversations(length):
    for turns in itertools.product(["x", "u", "a-", "s", "a", "s-", "t"], repeat=length):
        assert cheapest_edits(turns) == exhaustive(turns), turns


def test_longer_conversations():
    r = random.Random(2)
    for _ in range(150):
        turns = tuple(r.choices(["x", "u", "a", "s", "u-", "a-", "t-"], k=r.randint(4, 7)))
        assert cheapest_edits(turns) == exhaustive(turns), turns


def test_very_long_conversation():
    cost, audit = cheapest_edits(("s", *["u"] * 20_001))
    assert cost == 20_002 and len(audit) in range(20_002, 40_003)
