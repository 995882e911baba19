"""Reports that start at a company, and land by depth, on small hand-made groups."""

from corpforest import jobs

RELATIONS = [("T", "Top", None), ("A", "a", "T"), ("B", "b", "A"), ("C", "c", "A"), ("U", "Other", ""), ("V", "v", "U")]
OWNERSHIP = [("L1", "T"), ("L1", "B"), ("L2", "B"), ("L2", "B"), ("L3", "C"), ("L4", "V"), (None, "C"), ("L5", "A")]


def stored(spark, folder):
    spark.createDataFrame(RELATIONS, "company_id string, name string, parent string").write.parquet(
        f"{folder}/company_relations.parquet")
    spark.createDataFrame(OWNERSHIP, "land_id string, company_id string").write.parquet(
        f"{folder}/land_ownership.parquet")
    return folder


def test_branch_report(spark, scratch_dir):
    folder = stored(spark, scratch_dir)
    rows = sorted(jobs.branch_report(spark, folder, "A").collect(), key=lambda r: r.line_no)
    assert [(r.requested_id, r.root_id, r.line_no, r.company_id) for r in rows] == [
        ("A", "T", 2, "A"), ("A", "T", 3, "B"), ("A", "T", 4, "C")]
    assert rows[0].line.startswith(" ") and not rows[1].line.startswith(" ")
    whole = jobs.branch_report(spark, folder, "A", from_root=True).collect()
    assert sorted(whole) == sorted(jobs.company_tree(spark, folder, "A").collect()) and len(whole) == 4
    assert not jobs.branch_report(spark, folder, "nobody").collect()


def test_conglomerate_exposure(spark, scratch_dir):
    rows = jobs.conglomerate_exposure(spark, stored(spark, scratch_dir)).collect()
    assert sorted(map(tuple, rows)) == [("T", 0, 1, 1, 4), ("T", 1, 1, 1, 3), ("T", 2, 2, 3, 0)]
