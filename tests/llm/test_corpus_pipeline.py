"""The whole pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rnd = random.Random(3)

    def prose(n):
        return " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))

    items = [(1, prose(40))]
    rows = [(i, f"Shared menu line\n{prose(80)}", "en", ("a", "b")[i % 2], None) for i in range(60)]
    rows += [(100, rows[3][1], "en", "a", 1), (101, rows[4][1] + " more", "en", "a", 1),
             (102, prose(20) + " " + items[0][1], "en", "b", 1), (103, prose(30) + " you idiot, you moron", "en", "b", 1),
             (104, None, None, None, None), (105, "", "en", "b", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        docs = after
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == set(range(60)) | {104, 105}
    assert not any("menu" in (t or "") for t in left.values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left)
    assert sum(r.length for r in packed if r.doc_id in (104, 105)) == 2
