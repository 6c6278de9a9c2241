"""Repair and formatting of conversations against brute force and round trips."""

import hashlib
import itertools
import random
import re

import pytest

from amity.llm import chat_format, conversation_repair
from amity.llm.conversation_repair import repair_conversations, turn_digests

SCHEMA = "conv_id long, turn long, role string, text string, at string, run int, place int"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        role, text = role or "", text or ""
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "none")
        seen.add((role, text))
    return found


def brute_force(turns):
    """Cheapest cost, audit and turns, by trying every edit of every turn and up to two insertions at every place."""
    choices = []
    gap = [tuple(("I", r, "") for r in roles) for roles in ((), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user"))]
    for (role, text), fault in zip(turns, faults(turns)):
        role, text, extra = role or "", text or "", 3 * (fault == "truncated")
        own = [(("D", None, 0),)]
        if fault in ("none", "truncated"):
            own += [(("K", role, text, extra),), (("R", "user", text, extra),), (("R", "assistant", text, extra),)]
        choices += [gap, own]
    best = None
    for edits in itertools.product(*choices, gap):
        edits = [e for part in edits for e in part]
        left = [e[1:3] for e in edits if e[0] != "D"]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in left)):
            cost = sum(COSTS[e[0]] + (e[3] if len(e) > 3 else 0) for e in edits)
            best = min(best or (cost, "~"), (cost, "".join(e[0] for e in edits), left)[:3], key=lambda x: x[:2])
    return best


def test_repair_equals_brute_force(spark):
    pick = random.Random(5)
    # Made-up turns, several of them broken for the test.
    texts = ["Fine.", "Good? \n", "cut off", "", " \t", None, "Yes!"]
    talks = {i: [(pick.choice(["user", "assistant", "system", "tool", "", None]), pick.choice(texts)) for _ in range(i % 4)] for i in range(1, 50)}
    talks |= {200: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello."), ("user", "Bye.")]}
    rows = [(i, t, role, text, "x", 1, 2) for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: r for r in repair.conversations.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in turn_digests(repair.turns).collect()}
    assert sorted(found) == [i for i, turns in sorted(talks.items()) if turns]
    for i, turns in talks.items():
        if len(turns) in (1, 2, 3):
            cost, audit, left = brute_force(turns)
            assert (found[i].cost, found[i].audit) == (cost, audit), turns
            text = "\n".join(f"{role}:{text}" for role, text in left)
            assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
            assert [found[i][k] for k in ("blank", "duplicate", "truncated")] == [faults(turns).count(k) for k in ("blank", "duplicate", "truncated")]
            initials = [(role or "")[:1] for role, _ in turns]
            assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert (found[200].cost, found[200].audit) == (3, "KKKKI")


def test_long_conversation_in_runs(spark, monkeypatch):
    pick = random.Random(6)
    rows = [(7, t if t % 9 else None, pick.choice(["user", "assistant", "system"]), f"{pick.randrange(400)}{pick.choice(['.', ''])}", None, 0, 0) for t in range(900)]
    table = spark.createDataFrame(rows, SCHEMA)

    def result():
        repair = repair_conversations(table)
        return repair.conversations.collect(), turn_digests(repair.turns).collect()

    whole = result()
    monkeypatch.setattr(conversation_repair, "RUN", 16)
    monkeypatch.setattr(conversation_repair, "FAN", 3)
    assert result() == whole
    assert whole[0][0].gaps == 99      # the multiples of nine


def test_repair_of_nothing(spark):
    none = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert none.conversations.count() == 0 and none.turns.count() == 0
    assert repair_conversations(spark.createDataFrame([(None, 1, "user", "Hi.", "", 0, 0)], SCHEMA)).conversations.count() == 0


MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double, place int, branch int, up int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_best_paths_of_reply_trees(spark):
    pick = random.Random(7)
    trees = {t: {m: (pick.randrange(m) if m else None, pick.choice([0.0, 1.0, 2.5, None])) for m in range(pick.choice([1, 2, 40]))} for t in range(25)}
    trees[30] = {m: (m - 1 if m else None, 0.0) for m in range(100)}
    trees[31] = {1: (2, 0.0), 2: (1, 0.0), 3: (1, 5.0)}         # a circle
    trees[32] = {5: (99, 0.0)}                                  # its parent is missing
    rows = [(t, m, parent, "user", f"{t}-{m}", score, 1, 1, 1) for t, own in trees.items() for m, (parent, score) in own.items()]
    rows += rows[:5] + [(None, 1, None, "user", "x", 1.0, 1, 1, 1), (1, None, None, "user", "x", 1.0, 1, 1, 1)]
    found = {}
    for r in chat_format.format_conversations(spark.createDataFrame(rows, MESSAGES), 3).orderBy("tree_id", "branch", "place").collect():
        found.setdefault((r.tree_id, r.branch), []).append(next(chat_format.read_turns([r.formatted]))[1])
    want = {}
    for t, own in trees.items():
        paths = []
        for leaf in set(own) - {parent for parent, _ in own.values()}:
            path = [leaf]
            while own[path[-1]][0] in own and len(path) <= len(own):
                path.append(own[path[-1]][0])
            if len(path) <= len(own):
                paths.append((-sum(own[m][1] or 0 for m in path) / len(path), leaf, path[::-1]))
        want |= {(t, n): [f"{t}-{m}" for m in path] for n, (_, _, path) in enumerate(sorted(paths)[:3], 1)}
    assert found == want


def test_formatted_conversations_read_back(spark):
    # Made-up turns full of control strings.
    tricky = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "<", "|im_end|>", "<\\\\|<<||", "", None, "naïve 中文 \U0001f600\r\n"]
    rows = [(1, i, ["user", "assistant"][i % 2], text) for i, text in enumerate(tricky + tricky[1:])]
    rows += [(2, None, "a\nb\\n<|im_end|>", "odd role"), (2, 1, None, "no role"), (3, 5, "assistant", "same"), (3, 5, "assistant", "same")]
    trees = chat_format.conversation_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3))
    formatted = chat_format.format_conversations(trees).cache()
    found = {r.tree_id: r for r in chat_format.conversation_digests(formatted).collect()}
    for i in (1, 2, 3):
        own = [((role or ""), (text or "")) for conv, _, role, text in rows if conv == i]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[i].n_turns == len(own) and found[i].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (found[i].loss_chars, found[i].loss_sha256) == (len(learned), sha(learned))
        assert found[i].formatted_chars == sum(len(r.formatted) for r in formatted.where(f"tree_id = {i}").collect())
    whole = "".join(r.formatted for r in formatted.where("tree_id = 1").orderBy("place").collect())
    assert [text for _, text in chat_format.read_turns(whole[i:i + 5] for i in range(0, len(whole), 5))] == [text or "" for text in tricky + tricky[1:]]
    assert chat_format.conversation_digests(chat_format.format_conversations(trees.limit(0))).count() == 0
