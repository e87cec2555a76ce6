from clickcredit.sources.tables import read_table
from corpus_pipeline import STAGES, run


def test_each_stage_keeps_the_columns_and_changes_what_it_should(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents = read_table(spark, folder, "documents")
    counts = [documents.count()]
    for _, stage in STAGES:
        after = stage(spark, documents, folder)
        assert after.columns == documents.columns
        rows = after.collect()
        documents = spark.createDataFrame(rows, documents.schema)
        counts.append(len(rows))
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] > 0


def test_the_run_ends_in_a_mix_of_known_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    mixed = run(spark, folder)
    documents = read_table(spark, folder, "documents")
    assert mixed.columns == documents.columns
    assert 0 < mixed.count()
    assert mixed.join(documents, "doc_id", "left_anti").count() == 0
