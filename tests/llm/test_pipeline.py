import random

import corpus_pipeline
from quillspark.llm import corpus
from quillspark.llm.mixing import count_words, take_mix
from tests.llm.helpers import SCHEMA, documents, stored


def test_stages_keep_the_columns_and_work_on_what_is_left(spark, sf001):
    docs = corpus.documents(spark, sf001)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus.stored(stage(spark, docs, sf001), name)
        left[name] = docs.count()
        assert name == "byte_bpe" or docs.columns == before.columns
    assert 1000 > left["quality_rules"] > left["near_duplicate_join"] == left["secret_scan"] > 600
    assert left["byte_bpe"] == left["source_mix"]


def test_odd_tables(spark, workdir):
    rng = random.Random(1)
    prose = [" ".join(rng.choice(["une", "phrase", "de", "mots", "sans", "fin"]) + str(rng.randrange(99)) for _ in range(80)) for _ in range(6)]
    texts = [None, "", *prose, prose[0], "short"]
    docs = documents(spark, texts).selectExpr("if(doc_id = 3, null, doc_id) doc_id", "text", "lang", "source", "n_chars", "'q' quality", "1 verdict")
    labels = spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int")
    folder = stored(docs, workdir, labels=labels)
    assert corpus_pipeline.run(spark, folder).count() > 0
    stored(spark.createDataFrame([], SCHEMA), workdir, labels=labels.limit(0))
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_repeated_ids_lose_copies_only(spark):
    prose = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(3)]
    rows = [(1, prose[0]), (2, prose[0]), (2, prose[1]), (3, prose[2]), (3, prose[2]), (None, prose[0]), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    left = [(r["doc_id"], r["text"]) for r in corpus_pipeline.near_duplicate_join(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, prose[0]), (2, prose[1]), (3, prose[2]), (None, prose[0]), (4, None)], key=str)


def test_mixed_texts_hold_the_words_taken(spark):
    texts = [f" w{i} é\n" * (i % 40) for i in range(300)] + [None, ""]
    docs = documents(spark, texts, ["big" if i % 3 else "small" for i in range(302)])
    want = 1.5 * sum(i % 40 * 2 for i in range(300))
    rows = take_mix(docs).select(count_words("text").alias("n"), "n_chars", "text").collect()
    assert abs(sum(r["n"] for r in rows) - want) < 0.01 * want and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert {r["text"] for r in rows} <= set(texts)
