"""The conversation trie and the ranking of its tour against plain versions."""

import hashlib
import random
from collections import defaultdict

import pytest

from plinth.llm import tour, trie

#: Made up for the test.
TURNS = "conv_id long, turn long, role string, text string, depth string, node string, k1 int"


def plain(rows, others=()):
    talks = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    total, kids = defaultdict(lambda: [0, 0]), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        total[node][0] += not kids[node]
        if node:
            total[node][1] += (len(members[node]) - 1) * len(node[-1][1].encode())
            kids[node[:-1]] += 1
            total[node[:-1]][0] += total[node][0]
            total[node[:-1]][1] += total[node][1]
    ends = lambda n, m: hashlib.sha256(",".join(map(str, sorted(c for c in m if len(talks[c]) == len(n)))).encode()).hexdigest()
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), kids[n], *total[n], ends(n, m)) for n, m in members.items())


def found(spark, rows, others=None):
    turns = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], TURNS).repartition(3)
    more = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.prefix_trie(turns, more).collect())


def test_nodes_match_a_plain_trie(spark, monkeypatch):
    # Small blocks, so that long conversations, wide nodes and the tour are cut many times.
    monkeypatch.setattr(trie, "BLOCK_BITS", 2)
    monkeypatch.setattr(tour, "BLOCK_BITS", 3)
    monkeypatch.setattr(tour, "SHORT", 8)
    pick = random.Random(5)
    rows = [(c, t, "user" if t % 2 else None, pick.choice(["a", "ü", None, ""])) for c in range(40) for t in range(pick.randrange(5))]
    rows += [(50, t, "user", "long") for t in range(60)] + [(51, t, "user", "long") for t in range(55)]
    rows += [(60 + i, 0, "user", f"first {i}") for i in range(30)] + [(100 + i, 0, "user", "same") for i in range(30)]
    assert found(spark, rows, [7, 200, 201]) == plain(rows, [7, 200, 201])


def test_odd_rows(spark):
    # Distinct texts, so that turns with equal numbers or none have one order only where it matters.
    rows = [(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, None, "", ""), (None, 0, "user", "nobody"),
            (3, 5, "user", "w " * 100_000)]
    assert found(spark, rows) == plain(rows)
    assert found(spark, []) == []
    assert found(spark, [], [4, 9]) == plain([], [4, 9])


@pytest.mark.parametrize("n", [1, 2, 700])
def test_places_of_a_linked_list(spark, monkeypatch, n):
    monkeypatch.setattr(tour, "SHORT", 5)
    ids = random.Random(n).sample(range(10_000), n)
    links = spark.createDataFrame(list(zip(ids, [*ids[1:], None])), "id long, next long")
    assert sorted(map(tuple, tour.places(links).collect())) == sorted((i, at) for at, i in enumerate(ids))
