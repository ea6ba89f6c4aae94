"""The tree of common beginnings against one built from all beginnings of all conversations."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from ledgerstack.llm import conversations as c

TURNS = "conv_id long, turn long, role string, text string, place string"


def _expected(talks):
    """Node rows from ``talks``, a dict of conversation id to its list of (role, text)."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def under(node):
        found = [node]
        for n in found:
            found += below[n]
        return found

    rows = []
    for node in list(members):
        inside = under(node)
        ends = ",".join(str(i) for i in sorted(members[node]) if len(talks[i]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(below[node]), sum(not below[n] for n in inside),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in inside if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _rows(spark, talks):
    """Turns of made-up conversations, in no order."""
    rows = [(i, n or None, role or None, text or None, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


@pytest.mark.parametrize("at_a_time", [500_000, 4])
def test_equals_tree_of_all_beginnings(spark, at_a_time, monkeypatch):
    rnd = random.Random(3)
    common = [("user", "hello there"), ("", "")] + [("user", f"line {i}") for i in range(30)]
    talks = {i: [(rnd.choice(["user", "model"]), rnd.choice(["", "a", "a b", "b  c\n d"])) for _ in range(rnd.randrange(1, 5))] for i in range(150)}
    talks |= {i: common[:rnd.choice([2, 5, 32, 32, 32])] for i in range(150, 290)}
    talks |= {i: [] for i in range(290, 293)}
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    assert sorted(map(tuple, c.prefix_tree(_rows(spark, talks), ids).collect()), key=repr) == _expected(talks)

    # small ranges have many borders: merge them here as the job does
    monkeypatch.setattr(c, "IDS_A_ROW", 3)
    keys = {t: hashlib.md5(repr(t).encode()).digest() for turns in talks.values() for t in turns}
    order = sorted((b"".join(keys[t] for t in turns), i) for i, turns in talks.items())
    table = pa.table({"conv_id": [i for _, i in order], "path": pa.array([p for p, _ in order], pa.binary()),
                      "words": pa.array([[len(t[1].split()) for t in talks[i]] for _, i in order], pa.list_(pa.int32()))})
    found = [c._tree_rows(i, table.slice(i * at_a_time, at_a_time)) for i in range(-(-len(talks) // at_a_time))]
    rows = pa.Table.from_batches(found).to_pylist()
    border = sorted((r for r in rows if r["place"] is not None and r["ids"] is None), key=lambda r: (r["shard"], r["place"]))
    (merged,) = c._merge(iter([pa.RecordBatch.from_pylist(border)]))
    tops = {r["node"]: r for r in merged.to_pylist()}
    got = [(r["conv_id"], r["depth"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"])
           for r in [r for r in rows if r["place"] is None] + list(tops.values())]
    assert sorted(got) == sorted((r[0], r[1], *r[3:7]) for r in _expected(talks))
    assert sum(r["first"] for r in merged.to_pylist()) == len(tops)


def test_odd_rows(spark):
    # made-up turns: nulls, one number twice, repeated rows, no id
    rows = [(2, 1, "user", "b", None), (2, None, "user", "a", None), (1, 1, "user", None, None), (1, 1, "", "z", None),
            (3, 1, "user", "b", "y"), (3, 1, "user", "b", "y"), (None, 1, "user", "lost", None)]
    found = c.prefix_tree(spark.createDataFrame(rows, TURNS))
    assert found.where("depth = 0").select("conv_id", "n_convs", "n_children", "n_leaves").collect() == [(1, 3, 3, 3)]
    assert found.count() == 7 and found.where("ends_sha256 = sha2('1', 256)").select("depth").collect() == [(2,)]
    assert c.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
