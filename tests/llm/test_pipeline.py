import corpus_pipeline
from tests.llm.frames import documents, prose


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    item, passage = prose(1, 40), prose(2, 60)
    clean = ["\n".join(prose(10 * k + n, 12) + "." for n in range(8)) for k in range(10, 40)]
    junk = ["\n".join(["### | $$$ | %%% | @@@"] * (3 + k)) for k in range(10)]
    texts = [*clean, *junk, clean[0] + " end", f"{clean[1][:400]}\n{item}", f"{prose(5, 80)}.\n{passage}", f"{prose(6, 90)}.\n{passage}"]
    documents(spark, texts, ["a" if k % 2 else "b" for k in range(len(texts))]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 30), 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert kept[0].keys() == {*range(30), 40, 41, 42, 43}
    assert kept[1].keys() == {*range(30), 41, 42, 43}
    assert passage in kept[2][42] and passage not in kept[2][43] and len(kept[2]) == 33
    assert kept[3].keys() == {*range(30), 42, 43}
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= kept[3].keys() and all(r.text for r in mixed)
