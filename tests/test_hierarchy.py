from pyspark.sql import functions as F

from corpforest.operators import hierarchy as H
from corpforest.operators import nested as N
from corpforest.operators import ownership as O
from corpforest.operators import reports as R
from corpforest.session import materialize_with_metrics
from tests.golden import (GROUP_A_REPORT, GROUP_A_TEXT, ownership_df, relations_df)


def _index_rows(index):
    return sorted((r.root_id, r.company_id, r.depth, tuple(r.path)) for r in index.collect())


def test_index_golden(spark):
    index = H.hierarchy_index(relations_df(spark))
    assert _index_rows(index) == [
        ("A", "A", 0, ("A",)),
        ("A", "B", 1, ("A", "B")),
        ("A", "B-1", 1, ("A", "B-1")),
        ("A", "C10", 2, ("A", "B", "C10")),
        ("A", "C2", 2, ("A", "B", "C2")),
        ("A", "D", 3, ("A", "B", "C10", "D")),
        ("S", "S", 0, ("S",)),
    ]


def test_order_and_leaves(spark):
    ordered = H.ordered_index(H.hierarchy_index(relations_df(spark)))
    got = sorted((r.root_id, r.line_no, r.company_id, r.is_leaf) for r in ordered.collect())
    assert got == [("A", 1, "A", False), ("A", 2, "B", False), ("A", 3, "C10", False),
                   ("A", 4, "D", True), ("A", 5, "C2", True), ("A", 6, "B-1", True),
                   ("S", 1, "S", True)]


def test_report_and_nested(spark):
    rel, own = relations_df(spark), ownership_df(spark)
    ordered = H.ordered_index(H.hierarchy_index(rel))
    described = O.company_description(rel, own)
    lines = R.tree_lines(ordered, O.report_descriptions(described))
    report = R.tree_report(lines)
    got = [r.line for r in report.where("root_id = 'A'").orderBy("line_no").collect()]
    assert got == GROUP_A_REPORT
    nested = {r.root_id: r.hierarchical_structure
              for r in N.nested_hierarchy(ordered).collect()}
    assert nested == {"A": GROUP_A_TEXT, "S": "{'S': None}"}


def test_deep_chain_and_cycles(spark):
    rows = [("N0", "n", None)] + [(f"N{i}", "n", f"N{i - 1}") for i in range(1, 130)]
    rows += [("Q", "q", None), ("R", "r", "Q"), ("Q", "q", "R"), ("T", "t", "R")]
    index = H.hierarchy_index(relations_df(spark, rows))
    depths = {r.company_id: r.depth for r in index.collect()}
    assert depths["N129"] == 129
    assert depths["Q"] == 0 and depths["R"] == 1 and depths["T"] == 2
    assert index.count() == 130 + 3


def test_two_parents_and_nested_roundtrip(spark):
    import ast
    rows = [("R1", "r", None), ("R2", "r", ""), ("M", "m", "R1"), ("M", "m", "R2"),
            ("K", "k", "M"), ("q'x", "odd", "R1"), ('a\\b"c\'', "odd", "R1"),
            ("t\tz\u00a0\u2028", "odd", "M")]
    rel = relations_df(spark, rows)
    index = H.hierarchy_index(rel)
    ordered = H.ordered_index(index)
    texts = {r.root_id: r.hierarchical_structure
             for r in N.nested_hierarchy(ordered).collect()}

    def edges(node, parent, out):
        for k, v in node.items():
            if parent is not None:
                out.add((parent, k))
            if v is not None:
                edges(v, k, out)
        return out

    for root, text in texts.items():
        parsed = edges(ast.literal_eval(text), None, set())
        expected = {(r.path[-2], r.path[-1]) for r in index.where(F.col("root_id") == root)
                    .where("depth > 0").collect()}
        assert parsed == expected
    assert texts["R2"] == "{'R2': {'M': {'K': None, 't\\tz\\xa0\\u2028': None}}}"


def test_unfinished_chains_move_alone_while_few(spark, monkeypatch):
    plans = []

    def written(df, metrics=None, name="stage"):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize_with_metrics(df, metrics, name)

    monkeypatch.setattr(H, "materialize_with_metrics", written)
    relations = relations_df(spark, [("N0", "n", None)] + [(f"N{i}", "n", f"N{i - 1}") for i in range(1, 7)])
    for few, kind, threshold in ((H.FEW_IDS, "BroadcastHashJoin", "-1"), (0, "SortMergeJoin", "10m")):
        monkeypatch.setattr(H, "FEW_IDS", few)
        plans.clear()
        usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            assert [r[2] for r in _index_rows(H.hierarchy_index(relations))] == list(range(7))
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
        assert len(plans) == 4 and all(kind in plan for plan in plans[1:])
