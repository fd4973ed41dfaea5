"""The stages from raw documents to batches. All documents are made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    text = lambda extra="": " ".join(word() for _ in range(60)) + extra
    texts = [text(" vile hateful" if i % 5 == 0 else "") for i in range(400)]
    line = "one line that two documents have"
    texts += [f"{texts[1]} again", texts[2], f"{text()}\n{line}", f"{text()}\n{line}", None, ""]
    rows = [(i, t, 7, f"score {i}", i * 3, "dotted") for i, t in enumerate(texts)] + [(None, text(), 7, "", 0, "")] * 2
    schema = "doc_id long, text string, n_chars long, score string, n_lines long, `a.b` string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.names == spark.read.parquet(f"{scratch}/documents.parquet").columns, name
    found = {r.doc_id: r for r in docs.collect()}
    clean = {i for i in range(400) if i % 5}
    assert len(clean & found.keys()) > 0.98 * len(clean) and len(found.keys() - clean) < 12
    # The only line of 401 is gone, which makes it a copy of the empty ones.
    assert 400 not in found and None in found and {401, 404, 405} & found.keys() == {401}
    assert line in found[402].text and line not in found[403].text and found[403].n_chars == len(found[403].text)
    assert all(r.score == f"score {i}" and r.n_lines == i * 3 and r[5] == "dotted" for i, r in found.items() if i is not None)
    batches = corpus_pipeline.run(spark, scratch)
    assert batches.count() == docs.count() and batches.select("width", "batch", "slot").distinct().count() == docs.count()


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
