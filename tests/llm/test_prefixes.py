"""The prefix tree of conversations against a brute-force one; all turns are made up here."""

from __future__ import annotations

import collections
import hashlib
import random

from marketscope.llm.digests import id_list_digests
from marketscope.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, place string, block int"


def make_turns():
    """Conversations over few texts, so that many prefixes are shared, some longer than several column blocks."""
    rng = random.Random(3)
    rows = []
    for c in range(0, 240, 2):
        for t in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 13])):
            rows.append((c, t, rng.choice(["user", None]), rng.choice(["a", "bb", "é", None]), "x", 1))
    same = [(t, "user", "the same") for t in range(11)]
    rows += [(c, *turn, "x", 1) for c in range(1001, 1050) for turn in same]
    return rows + [(None, 0, "user", "nobody's", "x", 1), (7, None, "user", "first", "x", 1), (7, 0, "user", "later", "x", 1),
                   (9, 1, "user", "twice", "x", 1), (9, 1, "user", "twice", "x", 1)]


def brute_force(rows, further=()):
    found = collections.defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            found[c].append((turn is not None, turn or 0, role or "", text or ""))
    found |= {c: [] for c in further if c not in found}
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in found.items()}
    members = collections.defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    return {(m[0], members[p[:-1]][0] if p else None, len(p), len(m), children[p], leaves[p], saved[p],
             tuple(c for c in m if len(paths[c]) == len(p))) for p, m in members.items()}


def tree_rows(tree):
    ends = collections.defaultdict(list)
    for r in tree.ends.collect():
        ends[r.node].append(r.conv_id)
    return [(r.conv_id, r.parent_conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
             tuple(sorted(ends[r.node]))) for r in tree.nodes.collect()]


def test_tree_equals_brute_force(spark):
    rows = make_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    further = spark.createDataFrame([(c,) for c in (3, 5000, 9)], "conv_id long")
    got = tree_rows(prefix_tree(turns, further))
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, (3, 5000))


def test_one_very_long_conversation(spark):
    rows = [(1, t, "user", str(t % 3), "x", 1) for t in range(300)] + [(2, t, "user", str(t % 3), "x", 1) for t in range(170)]
    assert set(tree_rows(prefix_tree(spark.createDataFrame(rows, SCHEMA)))) == brute_force(rows)


def test_no_conversations(spark):
    tree = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.nodes.count() == 0 and tree.ends.count() == 0


def test_digests_of_long_id_lists(spark):
    rows = [(g, v) for g, values in {"a": range(-5000, 9000, 3), "b": [7], "c": [2, 10, 1]}.items() for v in values]
    df = spark.createDataFrame(rows + [("c", 2), (None, 4), ("a", None)], "g string, v long").repartition(5)
    want = {g: hashlib.sha256(",".join(map(str, sorted(v for h, v in rows if h == g))).encode()).hexdigest() for g in "abc"}
    assert {r.g: r.sha256 for r in id_list_digests(df, "g", "v").collect()} == want
