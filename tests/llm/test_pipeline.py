"""The corpus pipeline over planted cases: what has to go goes, clean documents stay."""

from __future__ import annotations

from .conftest import prose


def test_stages_catch_planted_cases_and_keep_clean_documents(spark, frame, odd_rows, tmp_path):
    import corpus_pipeline

    clean = [(k, prose(k, 90)) for k in range(100, 260)]
    junk = [(k, "%%% ### " * 40) for k in range(300, 340)]
    copies = [(k + 1000, text) for k, text in clean[:10]]
    item = prose(70, 25)
    leaked = [(400, f"{prose(71, 50)} {item} {prose(72, 50)}")]
    passage = prose(73, 63)
    sharing = [(500, f"{prose(74, 45)}\n{passage}"), (501, f"{prose(75, 45)}\n{passage}")]
    docs = frame([*odd_rows, *clean, *junk, *copies, *leaked, *sharing])
    folder = str(tmp_path)
    labels = [(k, 1, 0) for k, _ in clean[:80]] + [(k, 0, 0) for k, _ in junk[:20]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")

    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    kept = {k for k, _ in clean}
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names and kept <= ids(after), name
        seen.append(ids(docs) - ids(after))
        if name == "near-copies":
            assert after.where("doc_id is not null").count() == len(ids(after) - {None})
        docs = spark.createDataFrame(after.collect(), docs.schema)
    assert {k for k, _ in junk} <= seen[0] and {k for k, _ in copies} <= seen[1] and seen[2] == set() and 400 in seen[3]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert passage in texts[500] and passage not in texts[501] and prose(75, 45) in texts[501]
    assert kept <= ids(corpus_pipeline.run(spark, folder))
