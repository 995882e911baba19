"""Graph jobs against brute-force answers on small random relations with loops."""

import random

from corpforest.operators import graph as G
from corpforest.operators import hierarchy as H
from tests.golden import relations_df


def _random_relations(seed, n=40):
    rng = random.Random(seed)
    ids = [f"K{i}" for i in range(n)]
    rows = []
    for c in ids:
        for _ in range(rng.choice([1, 1, 1, 2])):
            p = rng.choice([None, "", " ", "MISSING", *ids])
            rows.append((c, "n", p))
    rows.append((None, "no id", ids[0]))
    rows.append(rows[0])
    return rows


def _reach(rows):
    links = {}
    for c, _, p in rows:
        if c is not None and p is not None:
            links.setdefault(c, set()).add(p)
    out = {}
    for c in links:
        seen, stack = set(), list(links[c])
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(links.get(x, ()))
        out[c] = seen
    return out


def test_cycles_and_components(spark):
    for seed in range(3):
        rows = _random_relations(seed)
        rel = relations_df(spark, rows)
        reach = _reach(rows)
        expected_cycles = {}
        for c, seen in reach.items():
            if c in seen:
                mates = {u for u in seen if c in reach.get(u, ())} | {c}
                expected_cycles[c] = (min(mates), len(mates))
        got = {r.company_id: (r.cycle_id, r.cycle_size)
               for r in G.cycle_members(rel).collect()}
        assert got == expected_cycles

        adj = {}
        for c, _, p in rows:
            if c is None:
                continue
            adj.setdefault(c, set())
            if p is not None and p.strip() != "" and p != c:
                adj[c].add(p)
                adj.setdefault(p, set()).add(c)
        comps = {}
        for start in adj:
            if start in comps:
                continue
            seen, stack = set(), [start]
            while stack:
                x = stack.pop()
                if x not in seen:
                    seen.add(x)
                    stack.extend(adj[x])
            for x in seen:
                comps[x] = seen
        companies = {c for c, _, _ in rows if c is not None}
        expected = {c: (min(comps[c]), len(comps[c] & companies)) for c in companies}
        got = {r.company_id: (r.component_id, r.component_size)
               for r in G.weak_components(rel).collect()}
        assert got == expected


def test_unreachable_reasons(spark):
    rows = [("A", "a", None), ("B", "b", "A"), ("O", "o", "GONE"), ("P", "p", "O"),
            ("X", "x", "Y"), ("Y", "y", "X"), ("Z", "z", "Y"), ("W", "w", " "),
            ("V", "v", "W"), ("S", "s", "S")]
    rel = relations_df(spark, rows)
    got = {r.company_id: r.reason
           for r in G.unreachable_companies(rel, H.hierarchy_index(rel)).collect()}
    assert got == {"O": "missing_parent", "P": "missing_parent", "X": "cycle", "Y": "cycle",
                   "Z": "cycle", "W": "blank_parent", "V": "blank_parent", "S": "cycle"}
