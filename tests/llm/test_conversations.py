"""Conversation repair against a search over all lists of edits.  All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import re

import pytest

from salecast.llm.conversations import cheapest_edits, repair_conversations

FORM = re.compile(r"(s?(ua)+)?")


def _brute_force(turns):
    """Cheapest, then alphabetically first edits by best-first search over every edit list."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and FORM.fullmatch(roles):
            return audit, cost
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if fault != "gone":
                more = fault == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(queue, (cost + more + 2, audit + "R", at + 1, roles + new))


def _code(role, fault):
    return "uas?".index(role) + {"": 0, "truncated": 4, "gone": 8}[fault]


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_equal_a_search_over_all_edit_lists(length):
    kinds = list(itertools.product("uas?", ["", "truncated"])) + [("u", "gone")]
    for turns in itertools.product(kinds, repeat=length):
        assert cheapest_edits(bytes(_code(*t) for t in turns)) == _brute_force(turns), turns


@pytest.mark.parametrize("roles", ["uauusaau", "suuaaua", "aaaaaa", "sssuu", "u?uas?a"])
def test_longer_conversations(roles):
    turns = [(r, "truncated" if i % 3 == 1 else "") for i, r in enumerate(roles)]
    assert cheapest_edits(bytes(_code(*t) for t in turns)) == _brute_force(turns)


def _repaired(spark, rows, columns="conv_id long, turn long, role string, text string"):
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, columns)).collect()}


def _hash(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_edits_and_repaired_text(spark):
    got = _repaired(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why"), (2, 4, "user", "Ok?\n"),
        (3, 0, "user", "Again."), (3, 0, "user", "Again."), (3, 1, "assistant", " \t"),
        (4, None, None, None),
    ])
    assert (got[1].audit, got[1].cost, got[1].repaired_sha256) == ("KK", 0, _hash("user:Hi.", "assistant:Hello!"))
    two = got[2]
    assert (two.gaps, two.truncated, two.illegal, two.audit, two.cost) == (2, 1, 1, "KKR", 3)
    assert two.repaired_sha256 == _hash("system:Be kind.", "user:Why", "assistant:Ok?\n")
    three = got[3]
    assert (three.duplicate, three.blank, three.illegal, three.audit, three.cost) == (1, 1, 1, "KDDI", 8)
    assert three.repaired_sha256 == _hash("user:Again.", "assistant:")
    assert (got[4].blank, got[4].gaps, got[4].audit, got[4].repaired_sha256) == (1, 0, "D", _hash())


def test_long_conversation_other_columns_and_empty_table(spark):
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", "x") for t in range(5000)]
    schema = "conv_id long, turn long, role string, text string, audit string"
    got = _repaired(spark, rows[::-1], schema)[7]
    assert got.audit == "K" * 5000 and got.cost == 0
    assert got.repaired_sha256 == _hash(*(f"{r[2]}:{r[3]}" for r in rows))
    assert _repaired(spark, [], schema) == {}
