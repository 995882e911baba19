"""Report requests on the golden companies: subtrees, indents, unknown ids."""

import datetime as dt

from corpforest import jobs
from tests.golden import GROUP_A_REPORT, write_inputs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
REQUESTS = [
    (1, "C10", True, None, T0),     # whole group from the top
    (2, "B", False, 0, T0),         # subtree of B
    (3, "B", False, 2, T0),         # subtree with two extra marks
    (4, "O", True, 0, T0),          # orphan: no group
    (5, "NOPE", True, 0, T0),       # unknown id
    (6, None, True, 0, T0),         # missing id
    (7, "", True, 0, T0),           # empty id
]


def _folder(spark, scratch_dir):
    return write_inputs(spark, scratch_dir, requests=REQUESTS)


def test_report_batch(spark, scratch_dir):
    folder = _folder(spark, scratch_dir)
    got = {}
    for r in jobs.report_batch(spark, folder).collect():
        got.setdefault(r.request_id, []).append((r.line_no, r.line))
    assert [line for _, line in sorted(got[1])] == GROUP_A_REPORT
    assert sorted(got[2]) == [
        (2, " B ;Birch Ltd ; No information about land parcels ownership number"),
        (3, "├── C10 ;Cedar Ten ;owner of 3 land parcels"),
        (4, "└──└── None"),
        (5, "└── C2 ;Cedar Two ;owner of 2 land parcels")]
    assert [line for _, line in sorted(got[3])][0] == (
        "├──├── B ;Birch Ltd ; No information about land parcels ownership number")
    assert set(got) == {1, 2, 3}


def test_request_outcomes(spark, scratch_dir):
    folder = _folder(spark, scratch_dir)
    got = {r.request_id: (r.status, r.lines) for r in jobs.request_outcomes(spark, folder).collect()}
    assert got == {1: ("ok", 6), 2: ("ok", 4), 3: ("ok", 4), 4: ("ungrouped", 0),
                   5: ("unknown", 0), 6: ("missing", 0), 7: ("missing", 0)}


def test_company_tree_and_lookup(spark, scratch_dir):
    folder = _folder(spark, scratch_dir)
    tree = jobs.company_tree(spark, folder, company_id="D").orderBy("line_no").collect()
    assert [r.line for r in tree] == GROUP_A_REPORT
    assert jobs.company_tree(spark, folder, company_id="X").count() == 0
    jobs.rebuild_enriched(spark, folder)
    looked = jobs.lookup_report(spark, folder, company_id="D").orderBy("line_no").collect()
    assert [(r.root_id, r.line_no, r.company_id, r.line) for r in looked] == [
        (r.root_id, r.line_no, r.company_id, r.line) for r in tree]


def test_subtree_nested_and_edges(spark, scratch_dir):
    folder = _folder(spark, scratch_dir)
    nested = {r.request_id: r.hierarchical_structure
              for r in jobs.subtree_nested(spark, folder).collect()}
    assert nested[2] == "{'B': {'C10': {'D': None}, 'C2': None}}"
    jobs.rebuild_enriched(spark, folder)
    edges = {tuple(r) for r in jobs.stored_tree_edges(spark, folder).collect()}
    assert edges == {("A", "A", "B", 1), ("A", "A", "B-1", 1), ("A", "B", "C10", 2),
                     ("A", "B", "C2", 2), ("A", "C10", "D", 3)}
