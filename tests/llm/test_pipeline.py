import os

import corpus_pipeline
from ledgerflow.llm.common import read_table


def test_each_stage_keeps_whole_documents_and_the_last_packs_them(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, tables_dir, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, tables_dir), name)
        assert docs.columns == columns and 0 < docs.count() <= rows
        rows = docs.count()
    places = corpus_pipeline.run(spark, tables_dir)
    assert {r.doc_id for r in places.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
