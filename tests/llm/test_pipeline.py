"""The pipeline's stages on small and odd rows."""

import corpus_pipeline


def ids(docs):
    return sorted((r.doc_id or 0, r.text or "") for r in docs.collect())


def test_copies_go_and_other_texts_of_the_same_id_stay(spark):
    docs = spark.createDataFrame([
        (1, "one text"), (2, "onetext"), (2, "another text"), (3, "a third"), (3, "a third"), (None, "no id"), (None, "no id"),
        (None, "a  third"), (4, None), (5, ""),
    ], "doc_id long, text string")
    kept = ids(corpus_pipeline.without_copies(spark, docs, ""))
    assert kept == [(0, "a  third"), (0, "no id"), (1, "one text"), (2, "another text"), (4, "")]


def test_near_copies_go_and_other_texts_of_the_same_id_stay(spark):
    words = [f"word{i}" for i in range(400)]
    near = " ".join(words[:-1] + ["changed"])
    docs = spark.createDataFrame([
        (1, " ".join(words)), (2, near), (2, "something else altogether in a few words"), (None, near), (None, "no id and no copy of it"),
    ], "doc_id long, text string")
    kept = ids(corpus_pipeline.without_near_copies(spark, docs, ""))
    assert kept == [(0, "no id and no copy of it"), (1, " ".join(words)), (2, "something else altogether in a few words")]


def test_mixing_places_each_row_by_its_own_text(spark, odd_documents):
    taken = corpus_pipeline.mixed(spark, odd_documents, "")
    assert taken.columns == [*odd_documents.columns, "position"]
    taken = taken.drop("position")
    most = {}
    for row in odd_documents.collect():
        most[row] = most.get(row, 0) + corpus_pipeline.MAX_PASSES
    rows = taken.collect()
    assert any(row.doc_id is None for row in rows)
    assert all(rows.count(row) <= most[row] for row in set(rows))


def test_the_training_order_survives_the_files(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    docs = corpus_pipeline.mixed(spark, spark.read.parquet(f"{base}/documents.parquet"), base)
    in_order = [(r.position, r.doc_id) for r in docs.collect()]
    assert in_order == sorted(in_order) and len(in_order) > 100
    docs.repartition(7).write.parquet(f"{scratch}/mixed")
    segmented = corpus_pipeline.segmented(spark, spark.read.parquet(f"{scratch}/mixed"), base)
    assert [(r.position, r.doc_id) for r in segmented.orderBy("position", "doc_id").collect()] == in_order


def test_stages_take_odd_and_empty_tables(spark, odd_documents, scratch):
    spark.createDataFrame([(1, 0, 1), (2, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    clashing = odd_documents.selectExpr("*", "1 as scored", "2 as toxicity", "3 as position", "4 as found_id", "5 as text_key", "6 as row")
    for docs in (odd_documents, odd_documents.limit(0), clashing):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, scratch)
            result.count()
            assert name == "pieces" or set(docs.columns) <= set(result.columns)
