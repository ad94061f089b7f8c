from __future__ import annotations

import os

import corpus_pipeline


def test_no_document_is_rejected_without_labels_to_learn_from(spark, odd, odd_documents, tmp_path):
    for name, rows in {"empty": [], "null": [(1, 1, None), (2, 0, None)], "one kind": [(1, 1, 1), (2, 0, 1), (6, 0, 1)]}.items():
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, odd, f"{tmp_path}/{name}").count() == len(odd_documents), name


def test_all_stages_run_over_odd_tables(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "secrets", "mixing", "packing"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, tables), f"test-{name}")
        assert kept.dtypes == docs.dtypes and kept.count() > 0.5 * docs.count()
        docs = kept
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}
