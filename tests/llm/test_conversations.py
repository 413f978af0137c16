"""The prefix trie against a plain dictionary of beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from cpelens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, n_convs int"


def plain(turns, ids=()):
    """Node rows by (conv_id, depth), from all beginnings of all conversations."""
    whole = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            whole[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: [t[2:] for t in sorted(found)] for c, found in whole.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, listed in whole.items():
        for depth in range(len(listed) + 1):
            members[tuple(listed[:depth])].append(conv)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(members[node]), len(node)] = (parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(trie):
    rows = trie.collect()
    out = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(out) == len(rows)
    return out


def made_up(seed, conversations, longest):
    """Made-up chats that often begin alike, with nulls, repeated turns and repeated turn numbers."""
    draw = random.Random(seed)
    turns = [(c, draw.choice([k, k, k, None, 0]), draw.choice(["user", "user", None]), draw.choice(["hi", "hi", "hé", "", None, "well"]), 1) for c in range(conversations) for k in range(draw.randint(0, longest))]
    return turns + turns[:5] + [(None, 1, "user", "no conversation", 1)]


@pytest.mark.parametrize("seed, conversations_, longest", [(1, 60, 4), (2, 9, 40)])
def test_every_node(spark, seed, conversations_, longest):
    turns = made_up(seed, conversations_, longest)
    trie = conversations.prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in range(conversations_)], "conv_id long"))
    assert found(trie) == plain(turns, range(conversations_))


def test_long_equal_conversations(spark):
    """Three made-up chats of 300 turns, two of them equal: several blocks, several bands."""
    turns = [(c, k, "user", f"{k % 7} {'x' * (c == 9 and k == 250)}", 1) for c in (4, 7, 9) for k in range(300)]
    frame = spark.createDataFrame(turns, SCHEMA)
    assert conversations.numbered(frame).where("conv_id = 7").select("block").distinct().count() > 1
    assert found(conversations.prefix_trie(frame)) == plain(turns)


def test_no_conversations(spark):
    assert found(conversations.prefix_trie(spark.createDataFrame([], SCHEMA))) == {}
