"""The pipeline from raw documents to tokens, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, data_root, tmp_dir):
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_dir}/{name}")
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
        counts.append(docs.count())
        assert docs.columns == columns or i == len(corpus_pipeline.STAGES) - 1
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > 0.6 * counts[0]
    assert corpus_pipeline.run(spark, folder).count() == counts[-1]
