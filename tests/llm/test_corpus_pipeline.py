"""The stages of the corpus pipeline on made-up documents."""

import random

import corpus_pipeline
from corpforest.session import materialize


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_stages_keep_clean_documents_only(spark, scratch_dir):
    item, passage = prose(1, 30), prose(2, 70)
    texts = {1: prose(3, 200), 2: prose(3, 200), 3: prose(3, 199), 4: "too short", 5: None, 6: "",
             7: prose(4, 90) + " " + item, 8: prose(5, 100) + " " + passage, 9: passage + " " + prose(6, 100),
             10: prose(7, 3000)}
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, kept string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    short = texts[10].split()[5]  # an item of one word that stands in a clean document
    spark.createDataFrame([(1, item), (2, short)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = [{1, 2, 3, 7, 8, 9, 10}, {1, 7, 8, 9, 10}, {1, 7, 8, 9, 10}, {1, 8, 9, 10}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, left):
        columns = docs.columns
        docs = materialize(stage(spark, docs, scratch_dir), "stage")
        assert docs.columns == columns
        assert {r.doc_id for r in docs.collect()} == expected
    kept = {r.doc_id: r for r in docs.collect()}
    assert all(kept[i].text == texts[i] for i in (1, 10))
    assert sum(passage in r.text for r in kept.values()) == 1
    assert all(r.n_chars == len(r.text) for r in kept.values())
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p.doc_id for p in pieces} == left[-1]


def test_stages_take_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch_dir).count() == 0


def test_contaminated_rows_go_one_by_one(spark, scratch_dir):
    item = prose(1, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, item), (None, prose(2, 60)), (5, f"{prose(3, 60)} {item}"), (5, prose(4, 60)), (5, prose(4, 60)), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [rows[1], *rows[3:]]))
