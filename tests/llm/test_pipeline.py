"""What each pipeline stage drops and keeps, on a made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, edited, prose


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    clean = [prose(rng, 60) for _ in range(120)]
    toxic = [prose(rng, 20) + " idiot moron " + prose(rng, 20) for _ in range(40)]
    copies = [t.upper() for t in clean[:10]]
    near = [edited(rng, t, 1) for t in clean[20:30]]
    texts = [*clean, *toxic, *copies, *near, *ODD_TEXTS]
    docs = documents(spark, texts, [f"s{i % 3}" for i in range(len(texts))])
    # Columns with names that stages use themselves.
    docs = docs.selectExpr("*", "doc_id AS copies", "'x' AS copy", "0 AS score", "'y' AS document", "true AS kept")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    marked = spark.createDataFrame([(i, int(120 <= i < 160)) for i in range(160) if i % 5], "doc_id long, toxic int")
    marked.write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        docs.write.parquet(f"{tmp_path}/{name}.parquet")
        docs = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    rest = set(kept["drop_toxic"])
    assert not rest & set(range(120, 160)) and rest >= {*range(120), *range(160, 180)}
    assert set(range(120, 180)) & set(kept["drop_copies"]) == {*range(160, 180)} and not set(range(10)) & set(kept["drop_copies"])
    assert not set(range(170, 180)) & set(kept["drop_near_copies"]) and set(range(10, 120)) <= set(kept["drop_near_copies"])
    assert set(kept["mix_sources"]) <= set(kept["drop_near_copies"])
    assert max(map(kept["mix_sources"].count, set(kept["mix_sources"]))) <= 3

    assert docs.where("copies != doc_id OR copy != 'x' OR score != 0 OR document != 'y' OR NOT kept").isEmpty()

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in encoded.collect()) == sorted(kept["mix_sources"])


def test_empty_tables(spark, tmp_path):
    documents(spark, ["a"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
