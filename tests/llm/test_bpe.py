import random

import pytest
import tiktoken

from quillspark.llm import bpe
from tests.llm.helpers import documents

TEXTS = ["", None, "a", "hello world " * 90, "x" * 700, "   \n\n  " * 60, "don't stop, we'll see " * 40, "日本語のテキスト" * 80,
         "tab\tand  two   spaces\n" * 50, "aé🎉b " * 100, "<|endoftext|>", "12345 " * 99 + " "]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_pieces_of_long_texts_give_the_ids_of_the_whole(spark, ranks):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("ab é'\n s1.") for _ in range(900)) for _ in range(60)] + TEXTS[3:5]
    whole = tiktoken.Encoding("w", pat_str=bpe.PATTERN, mergeable_ranks=bpe._encoding(ranks)._mergeable_ranks, special_tokens={})
    for chunk in (64, 1 << 15):
        rows = bpe.encode_documents(documents(spark, texts), ranks, chunk_chars=chunk)
        got = rows.withColumn("back", bpe.decoder(ranks)("ids")).collect()
        assert len(got) == len(texts)
        for r in got:
            text = texts[r["doc_id"]] or ""
            assert memoryview(bytes(r["ids"])).cast("I").tolist() == whole.encode_ordinary(text)
            assert bytes(r["back"]).decode() == text


def test_borders_are_where_both_readings_agree():
    assert bpe.resynchronised("some wo", "rds here") == 3
    assert bpe.resynchronised("aaaa", "aaaa") is None and bpe.resynchronised("a  ", "  b c") == 3


def test_no_documents_and_clashing_columns(spark, ranks):
    assert bpe.digest_tokens(documents(spark, []), ranks).count() == 0
    docs = documents(spark, ["a b", "a b"]).withColumnRenamed("lang", "ids").withColumnRenamed("source", "text_key")
    assert {r["n_tokens"] for r in bpe.digest_tokens(docs, ranks).collect()} == {2}
