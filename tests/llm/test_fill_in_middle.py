"""Fill-in-the-middle texts against plain cutting; all texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpforest.llm import fill_in_middle as fim


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_plain_cutting_and_texts_come_back(spark):
    rng = random.Random(4)
    odd = [None, "", " ", "a", "<P> inside", "ends in <", "\U0001f600é\n\t<S", "word " * 60_000, "x" * 200_000, "\n" * 70_000]
    texts = odd + ["".join(rng.choice("ab é<>PSM.\n") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (3, "a"), (3, "a")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, form int")
    made = fim.fill_in_middle(docs)
    got = made.withColumn("back", fim.restore_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(repr(by_hand(*r)) for r in rows)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert not fim.fill_in_middle(docs.limit(0)).collect()


@pytest.mark.parametrize("share, kind", [(0.01, fim.ArrayContainer), (0.5, fim.BitmapContainer), (1.0, fim.RunContainer)])
def test_boundary_sets_select_every_member(share, kind):
    inside = np.random.default_rng(1).random(150_000) < share
    members = np.nonzero(inside)[0]
    found = fim.BoundarySet(inside)
    assert len(found) == len(members) and isinstance(found.containers[0], kind)
    for k in [0, *range(1, len(members), 997), len(members) - 1]:
        assert found.select(k) == members[k]
