from __future__ import annotations

import corpus_pipeline
from corpus_rows import frame, odd_rows, prose


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    passage = prose(500, 30)
    clean = [(i, prose(i, 150, 2000), "en", ("a", "b")[i % 2], 1) for i in range(10, 40)]
    copies = [(100 + i, clean[i][1].capitalize() + "\n", "en", "a", 1) for i in range(5)]
    leaks = [(200, prose(7, 50) + " " + passage, "en", "a", 1)]
    hidden = [(300, prose(8, 150, 2000) + " password: abcdefghijklmnop", "en", "a", 1)]  # made up for the test
    frame(spark, clean + copies + leaks + hidden + odd_rows()).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns, name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {r[0] for r in clean} <= set(left) and not {1, 2, 3, 4, 200, *range(100, 105)} & set(left)
    assert left[300].endswith("[secret]")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.where("taken > 0").count() == mixed.count() > 0
