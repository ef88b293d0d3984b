"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from retail_spark.llm.common import stored, table
from tests.conftest import data_root


def test_stages_keep_good_documents_and_their_columns(spark):
    data_dir = f"{data_root()}/sf0.001"
    docs = table(spark, data_dir, "documents")
    columns, good = docs.columns, table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns and docs.count() > 0
        if name in ("quality classifier", "language identification"):
            lost = before.join(docs, "doc_id", "left_anti").join(good, "doc_id")
            assert lost.count() <= 0.03 * good.count()
    tokens = corpus_pipeline.run(spark, data_dir)
    assert tokens.count() == docs.count() and tokens.filter(F.size("ids") == 0).count() == 0
