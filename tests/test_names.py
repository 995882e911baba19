"""Similar company names against comparing all pairs."""

import random
from collections import defaultdict

from corpforest.operators.names import similar_names
from tests.golden import relations_df


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(companies):
    ids = defaultdict(set)
    for company, name, _ in companies:
        if company is not None and name is not None and name.strip():
            ids[name.strip().upper()].add(company)
    keys = sorted(ids, key=lambda k: k.encode())
    out = [(k, k, 0, len(ids[k]), len(ids[k])) for k in keys if len(ids[k]) > 1]
    for i, a in enumerate(keys):
        out += [(a, b, d, len(ids[a]), len(ids[b])) for b in keys[i + 1:]
                if abs(len(a) - len(b)) <= 2 and (d := edits(a, b)) <= 2]
    return sorted(out)


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(11)
    names = ["", None, " ", "A", "b", "AB", "Ab ", "\tabc\n", "é", "\U0001f600", "a b", "ab"]
    bases = ["".join(rng.choice("abcde é") for _ in range(size)) for size in (3, 8, 20, 39, 40, 41, 42, 43, 60, 300) for _ in "xy"]
    for base in bases:
        names.append(base)
        for _ in range(6):
            letters = list(base)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "z", "é"])
            names.append("".join(letters))
    companies = [(f"C{i % 90}", name, None) for i, name in enumerate(names)] + [(None, "ab", None), ("C5", "AB", None)]
    got = sorted(tuple(r) for r in similar_names(relations_df(spark, companies)).collect())
    assert got == all_pairs(companies)
