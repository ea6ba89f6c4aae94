"""Household grouping against a plain union-find over every pair of customers."""

import random

from ledgerstack.operators.households import households

SCHEMA = "customer_id bigint, address string, city_id bigint, email string"


def brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def key_sets(r):
        keys = set()
        if r[3] is not None:
            keys.add(("e", r[3].strip().lower()))
        if r[1] is not None and r[2] is not None:
            keys.add(("a", r[2], r[1].strip().upper()))
        return keys

    for a in rows:
        for b in rows:
            if a[0] != b[0] and key_sets(a) & key_sets(b):
                parent[find(a[0])] = find(b[0])
    groups = {}
    for r in rows:
        if r[0] in parent:
            groups.setdefault(find(r[0]), set()).add(r[0])
    out = set()
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


def test_households_match_union_find(spark):
    rnd = random.Random(7)
    rows = []
    # made-up customers: shared emails and addresses in mixed case and spacing, long chains
    for i in range(1, 160):
        email = rnd.choice([None, f"e{rnd.randint(1, 40)}@x.test", f" E{rnd.randint(1, 40)}@X.TEST "])
        addr = rnd.choice([None, f"{rnd.randint(1, 50)} elm st", f"{rnd.randint(1, 50)} ELM ST  "])
        city = rnd.choice([None, 1, 2])
        rows.append((i, addr, city, email))
        if rnd.random() < 0.1:
            rows.append((i, addr, city, email))
    chain = [(1000 + i, f"{i} chain rd", 3, f"c{i + 1}@x.test") for i in range(12)]
    chain += [(1100 + i, f"{i + 1} chain rd", 3, f"c{i + 1}@x.test") for i in range(12)]
    rows += chain
    got = {tuple(r) for r in households(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_a_shuffled_chain_is_one_household(spark):
    n, rnd = 300, random.Random(3)
    ids = rnd.sample(range(1, 10**6), n)  # made-up customers, each sharing a key with the next
    rows = [(ids[i], f"{i // 2} elm st", 1, f"e{(i + 1) // 2}@x.test") for i in range(n)]
    got = households(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.HouseholdID, r.HouseholdSize) for r in got} == {(min(ids), n)} and len(got) == n
