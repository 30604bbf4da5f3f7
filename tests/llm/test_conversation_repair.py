import hashlib
import re
from itertools import product

import pytest

from paxflow.llm import conversation_repair
from paxflow.llm.conversation_repair import cheapest_repair, repair_conversations, repair_digests

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, steps int"

# Made-up chats: sound, empty, repeated, cut short, with wrong, NULL and unknown roles.
CHATS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (4, "assistant", "Hello")],
    3: [(None, "assistant", "Hello."), (3, "user", None), (3, None, "What?")],
    4: [(0, "tool", "x."), (1, "tool", "y."), (2, "tool", "z. \n")],
    5: [(0, "user", " \t"), (1, "user", "")],
    None: [(0, "user", "One."), (2, "assistant", "Two!"), (5, "user", "One.")],
}


def by_trying_all(letters):
    """The cheapest edits of all those with at most one message inserted before each place, two at the end."""
    best = None
    for kept in product("KDua", repeat=len(letters)):
        options = [("", "u", "a")] * len(letters) + [("", "u", "a", "ua")]
        for added in product(*options):
            roles, audit, cost = "", "", 0
            for letter, edit, more in zip([*letters, ""], [*kept, ""], added):
                roles, audit, cost = roles + more, audit + "I" * len(more), cost + 3 * len(more)
                if not edit:
                    continue
                if edit == "D":
                    audit, cost = audit + "D", cost + 4
                    continue
                if letter == "-":
                    break
                roles += letter.lower() if edit == "K" else edit
                audit += "K" if edit == "K" else "R"
                cost += 3 * letter.isupper() + 3 * (edit != "K")
            else:
                if SOUND.fullmatch(roles):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_every_short_conversation_gets_the_cheapest_repair():
    for n in range(4):
        for letters in product("suaUx-", repeat=n):
            assert cheapest_repair("".join(letters)) == by_trying_all(letters)


def test_parts_do_not_change_the_repair(monkeypatch):
    some = ["".join(letters) for letters in product("uaUx-", repeat=5)]
    whole = [cheapest_repair(x) for x in some]
    monkeypatch.setattr(conversation_repair, "PART", 2)
    assert [cheapest_repair(x) for x in some] == whole


def test_very_long_conversation():
    cost, audit = cheapest_repair("ua" * 50_000 + "-uu")
    assert (cost, audit) == (7, "K" * 100_000 + "DKR")


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(c, t, role, text, "x", 1) for c, messages in CHATS.items() for t, role, text in messages]
    return spark.createDataFrame(rows, SCHEMA)


def test_faults_and_repairs(chats):
    found = {r.conv_id: r for r in repair_conversations(chats).collect()}
    faults = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in found.items()}
    assert faults == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 1, 0, 0, 2, 10, "RRD"),
        4: (0, 0, 0, 0, 2, 10, "DRR"),
        5: (0, 2, 0, 0, 1, 8, "DD"),
        None: (3, 0, 1, 0, 0, 4, "KKD"),
    }
    assert found[5].repaired == []
    assert [tuple(m) for m in found[4].repaired] == [("user", "y."), ("assistant", "z. \n")]
    assert all(SOUND.fullmatch("".join(m.role[0] for m in r.repaired)) for r in found.values())


def test_digests_cover_conversations_without_messages(chats):
    got = {r.conv_id: r for r in repair_digests(chats.where("conv_id = 1"), chats).collect()}
    assert set(got) == set(CHATS)
    text = "system:Be brief.\nuser:Hi?\nassistant:Hello."
    assert got[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (got[2].cost, got[2].audit, got[2].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_empty_table(chats):
    assert repair_conversations(chats.limit(0)).count() == 0
