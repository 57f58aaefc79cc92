"""The prefix trie against one that is built node by node."""

import hashlib
import random

import pytest

from fleetscope.llm import conversation_trie as ct

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(rows, without_turns=()):
    conversations = {c: [] for c in without_turns}
    for c, turn, role, text, _ in rows:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in conversations.items()}
    members = {}
    for c, ts in turns.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), set()).add(c)
    out = []
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in subtree)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    """Made-up chats: many shared openings, equal conversations, one long one, and odd rows."""
    rng = random.Random(5)
    texts = ["yes", "no, thanks", "tell me more ", ""]
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(texts), 7) for c in range(60) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", f"same words {t}", 7) for c in range(100, 130) for t in range(4)]
    rows += [(200, t, "user", "same words 0" if t == 0 else "on and on", 7) for t in range(90)]
    rows += [(300, None, None, None, 7), (300, None, "user", None, 7), (300, 1, "user", "a", 7), (300, 1, "user", "a", 7), (None, 1, "user", "a", 7), (-5, 1, "user", "a", 7)]
    return rows


@pytest.mark.parametrize("shard_turns", [1, 60, 10_000])
def test_same_as_node_by_node(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(ct, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(ct, "CHUNK_IDS", 7)
    rows = made_up_rows()
    random.Random(shard_turns).shuffle(rows)
    ids = spark.createDataFrame([(400,), (300,), (None,)], "conv_id long")
    trie = ct.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert trie.columns == list(COLUMNS)
    assert sorted(map(tuple, trie.collect()), key=str) == plain_trie(rows, [400])


def test_no_conversations(spark):
    assert ct.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queue_gives_back_what_it_spilled():
    rng = random.Random(2)
    queue, waiting = ct.SpillingQueue(3, most=10), []
    for now in range(300):
        for _ in range(rng.randrange(4)):
            entry = (now + rng.randrange(1, 50), rng.randrange(3), rng.randrange(100))
            queue.push(entry)
            waiting.append(entry)
        for key in range(3):
            due = [e for e in waiting if e[:2] == (now, key)]
            assert sorted(queue.pop_matching((now, key))) == sorted(due)
            waiting = [e for e in waiting if e[:2] != (now, key)]
