import os

import corpus_pipeline
from emberflow.llm.bpe import read_tokenizer, load_tokenizer


def test_stages_keep_columns_and_encode_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema == before.schema
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert 0.5 * before.count() < len(kept) < before.count()
    tokenizer = load_tokenizer(read_tokenizer())
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(kept)
    for row in rows[:50]:
        assert row.n_tokens == len(tokenizer.encode(kept[row.doc_id] or "", add_special_tokens=False).ids)


def test_clear_cases(spark, docs, tmp_path):
    # The insults and the benchmark passage are made up for this test.
    story = " ".join(f"story{i}" for i in range(100))
    passage = " ".join(f"asked{i}" for i in range(20))
    texts = ["You are a pathetic idiot.", story, story + " end", "clean text", f"answer: {passage}", None, ""]
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").where("doc_id > 0").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs(texts).select("doc_id", "text", "lang", "source").selectExpr("*", "cast(length(text) as long) as n_chars")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 3, 5, 6}
