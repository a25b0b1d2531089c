from collections import Counter

from pyspark.sql import functions as F

from quillspark.llm.sharding import assign_shards, jump_state, shard_documents
from tests.llm.helpers import documents, stored


def jump_hash(key, shards):
    """The published loop, with Python's integers."""
    key, stop, jump = key % 2**64, -1, 0
    while jump < shards:
        stop = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((stop + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return stop


def test_shards_follow_the_published_function(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(7, 4000, 13)]
    df = spark.createDataFrame([(k,) for k in keys], "k long").select("k", jump_state(F.col("k"), 24).alias("s"))
    for r in df.collect():
        assert r["s"]["shard"] == jump_hash(r["k"], 24)
        assert (24 if r["s"]["jump"] == 24 else r["s"]["shard"]) == jump_hash(r["k"], 25)


def test_slots_have_no_gaps_and_odd_rows_stay(spark):
    rows = [(i % 50 if i % 7 else None, "x", i) for i in range(600)] + [(3, "same", 0)] * 40
    df = assign_shards(spark.createDataFrame(rows, "id long, slot string, block int"), "id", shards=5, slot_blocks=3)
    got = df.collect()
    assert len(got) == 640 and df.columns.count("slot") == 1
    for shard, n in Counter(r["shard"] for r in got).items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))


def test_documents_query_measures_texts_and_takes_empty_tables(spark, workdir):
    import zlib

    got = shard_documents(spark, stored(documents(spark, ["é", None, ""]), workdir)).orderBy("doc_id").collect()
    assert [(r["size"], r["text_crc32"]) for r in got] == [(10, zlib.crc32("é".encode())), (8, 0), (8, 0)]
    assert shard_documents(spark, stored(documents(spark, []), workdir)).count() == 0
