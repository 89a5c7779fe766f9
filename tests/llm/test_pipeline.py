"""The whole pipeline over a small corpus made for the test."""

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    sentence = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    docs = [
        (1, sentence("a"), "s"), (2, sentence("a"), "s"), (3, sentence("a") + " more", "s"),  # equal and near copies
        (4, "You are a stupid worthless idiot, a pathetic moron", "s"), (5, "before " + sentence("item", 20) + " after", "s"),
        (None, "clean without an id", "s"), (None, "another clean one", None), (5, "clean with a used id", "s"), (6, "", "s"), (7, None, "s")]
    tables = {
        "documents": (docs, "doc_id long, text string, source string"), "labels": ([(4, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, sentence("item", 20))], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    left = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = sorted(r.doc_id or 0 for r in left)
    assert ids[:2] == [0, 0] and set(ids[2:]) in ({2, 5, 7}, {3, 5, 7})
    assert len(left) == 5 and all(len(r.ids) == r.n_tokens for r in left)
