"""Conversation tries and subtree sums against plain versions, on made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict

from mixspark.llm.prefix_trie import prefix_trie
from mixspark.llm.tree_contraction import subtree_totals

TURNS = "conv_id long, turn long, role string, text string, node string, depth string, n_convs long"


def plain_trie(conversations):
    nodes, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(nodes[node]) - 1) * words + sum(saved[c] for c in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(ids), len(node), min(nodes[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], saved[node], digest(ends[node]))
        for node, ids in nodes.items()
    )


def test_trie_of_made_up_conversations(spark):
    # All turns are invented for this test.
    rng = random.Random(5)
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randrange(1, 12)):
            rows.append((conv_id * 7, turn if turn or conv_id % 3 else None, ("user", "assistant")[turn % 2], " ".join("hi there  you".split(" ")[: rng.randrange(3)])))
    rows += [rows[0], rows[0], (9000, 5, None, None), (9001, 5, "", ""), (9001, 5, "b", "x"), (9001, 5, "a", "y")]
    rows += [(9002, 4096 * i, "user", f"long {i}") for i in range(30)] + [(9003, 4096 * i, "user", f"long {i}") for i in range(29)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        conversations[conv_id].append((role or "", text or ""))
    conversations[9999] = []
    df = spark.createDataFrame([(*r, "x", "y", 1) for r in [*rows, (None, 1, "user", "nobody's")]], TURNS).repartition(3)
    got = prefix_trie(df, spark.createDataFrame([(9999,), (0,), (None,)], "conv_id long")).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in got) == plain_trie(conversations)


def test_trie_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_subtree_sums_of_a_chain_with_side_branches(spark):
    rng = random.Random(1)
    tree = [(i, i - 1 if i else None, i, i, 1) for i in range(40)]
    for i in range(40, 120):
        above = rng.randrange(i)
        tree.append((i, above, tree[above][2] + 1, i, 1))
    want = {node: [value, one] for node, _, _, value, one in tree}
    for node, above, *_ in sorted(tree, key=lambda r: -r[2]):
        if above is not None:
            want[above] = [a + b for a, b in zip(want[above], want[node])]
    got = subtree_totals(spark.createDataFrame(tree, "node long, parent long, depth long, a long, b long"), ["a", "b"]).collect()
    assert {r.node: [r.a, r.b] for r in got} == want and len(got) == len(tree)
