import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quillspark.llm.quality import BUCKET_BITS, judge_documents, quality_facts
from tests.llm.helpers import documents, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, "a b a b a b", "x\n\nx\n x\nx\n", "# $5 é ünï|　wide\x85", "one two three one two three four", " ", "w " * 60, "ab", "\n\n"]


def facts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)]


def test_facts_match_a_plain_count(spark):
    rated = quality_facts(np.zeros(1 << BUCKET_BITS, np.float32)).func(pa.array(ODD)).to_pylist()
    assert [list(r.values())[:5] for r in rated] == [facts(t) for t in ODD]


def test_score_tells_held_out_junk_from_good_texts(spark, sf001):
    judged = judge_documents(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    kept = {r["quality"]: r["kept"] for r in judged.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.4


def test_short_null_and_missing_texts_are_rejected(spark, workdir):
    labels = spark.createDataFrame([(0, 1), (None, 1), (99, None)], "doc_id long, quality int")
    got = judge_documents(spark, stored(documents(spark, ODD), workdir, labels=labels)).collect()
    assert len(got) == len(ODD) and not any(r["kept"] for r in got)
    assert judge_documents(spark, stored(documents(spark, []), workdir, labels=labels)).count() == 0
