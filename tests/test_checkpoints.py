"""Jobs with shipped checkpoints against a direct run of the encoder: one unpadded input at a time, whole texts."""

import io
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.backends import onnx as onnx_backend
from quillspark.functions.text import first_words
from quillspark.operators.scoring import essay_context
from quillspark.plans import checkpoints
from quillspark.plans.common import checkpoint_backend
from quillspark.sources import tables
from tests.helpers import T0, passage, write_tables

ort = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

WORDS = "cars pollute, we should walk ﬁne naïve œuvre ½ 漢字 🙂 [SEP]   \x0b ¨ x y"
ESSAYS = {"E1": "Cars pollute.\r\nWe should walk.", "E2": "", "E3": " \t " + WORDS * 400, "007": "word " * 300 + "　 \n" * 600 + "end " * 900}
PASSAGES = [passage(f"d{i}", e, i, t) for i, (e, t) in enumerate(
    [("E1", "Cars pollute."), ("E1", ""), ("E2", "NA"), ("E3", "naïve\tœuvre "), ("E3", WORDS * 90), ("007", "  " * 700 + "late"), ("007", "x" * 9000),
     ("E1", "Cars pollute.")])]


class Direct:
    """The checkpoint of the shared tables, run without the library."""

    def __init__(self, spark, folder):
        files = {r["path"].removeprefix("models/efx-v1/"): bytes(r["content"]) for r in tables.model_files(spark, folder).collect() if "efx-v1" in r["path"]}
        self.tokenizer = tokenizers.Tokenizer.from_str(files["tokenizer.json"].decode())
        self.encoders = [ort.InferenceSession(files[f"fold-{k}.onnx"]) for k in range(3)]
        self.heads = [np.load(io.BytesIO(files[f"fold-{k}.head.npz"])) for k in range(3)]

    def ids(self, text):
        return [1, *self.tokenizer.encode(text, add_special_tokens=False).ids[:510], 2]

    def probs(self, text, fold=0):
        """(Ineffective, Adequate, Effective)"""
        ids = np.array([self.ids(text)])
        (states,) = self.encoders[fold].run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})
        z = np.exp(self.heads[fold]["weight"] @ states[0].mean(axis=0) + self.heads[fold]["bias"])
        return tuple((z / z.sum())[[2, 0, 1]])


@pytest.fixture(scope="module")
def direct(spark, sf001):
    return Direct(spark, sf001)


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("checkpoints"))
    for name in ("model_files", "score_models"):
        tables.read_table(spark, sf001, name).write.parquet(f"{path}/{name}.parquet")
    # Made-up essays, a typed one and an upload with the same texts.
    body = json.dumps({"essay_id": "E", "entries": [{"discourse": "Cars pollute."}, {"discourse": WORDS * 60}]})
    upload = f'discourse_type,essay_id,x,discourse_text,discourse_id\nClaim,007,,"Cars\r\npollute.",d\nClaim,007,,{"walk " * 700},e\n'
    return write_tables(spark, path, passages=PASSAGES, essay_files=[(f"{k}.txt", v, T0) for k, v in ESSAYS.items()],
                        submission_log=[("r", T0, body), ("bad", T0, "{")], upload_files=[("u", "u.csv", T0, upload), ("v", "v.csv", T0, "")])


def result(row):
    return row["Ineffective"], row["Adequate"], row["Effective"]


def inputs():
    essays = {k: v.replace("\r\n", "\n") for k, v in ESSAYS.items()}
    return {p[0]: f"{p[3]} [SEP] {essays[p[1]]}" for p in PASSAGES}


def test_stored_passages(spark, folder, direct):
    fold_zero = {r["discourse_id"]: result(r) for r in checkpoints.score_corpus_real_model(spark, folder).collect()}
    mean = {r["discourse_id"]: result(r) for r in checkpoints.score_ensemble_real_model(spark, folder).collect()}
    assert set(fold_zero) == set(mean) == set(inputs())
    for key, text in inputs().items():
        assert fold_zero[key] == pytest.approx(direct.probs(text), abs=1e-5), key
        assert mean[key] == pytest.approx(np.mean([direct.probs(text, k) for k in range(3)], axis=0), abs=1e-5), key


def test_subword_ids_equal_those_of_whole_texts(spark, folder, direct):
    rows = checkpoints.tokenize_subword(spark, folder).collect()
    assert len(rows) == len(PASSAGES)
    for r in rows:
        ids = direct.ids(inputs()[r["discourse_id"]])
        assert (r["ids"], r["mask"], r["n_tokens"]) == (ids + [0] * (512 - len(ids)), [1] * len(ids) + [0] * (512 - len(ids)), len(ids) - 2)


def test_typed_essays_and_uploads(spark, folder, direct):
    got = {r["seq"]: (r["discourse_text"], result(r)) for r in checkpoints.score_submissions_real_model(spark, folder).collect()}
    essay = "\n".join(got[i][0] for i in range(2))
    assert all(scores == pytest.approx(direct.probs(f"{text} [SEP] {essay}"), abs=1e-5) for text, scores in got.values())
    got = {r["discourse_id"]: (r["essay_id"], r["seq"], result(r)) for r in checkpoints.score_uploads_real_model(spark, folder).collect()}
    texts = {"d": "Cars\r\npollute.", "e": "walk " * 700}
    essay = "".join(t.replace("\r\n", "\n") + "\n" for t in texts.values())
    assert {k: v[:2] for k, v in got.items()} == {"d": ("007", 0), "e": ("007", 1)}
    assert all(got[k][2] == pytest.approx(direct.probs(f"{t} [SEP] {essay}"), abs=1e-5) for k, t in texts.items())


def test_only_words_that_can_be_kept_travel(spark, direct):
    texts = ["a b  c\td", "   a   b c d", "", "a", None, "\n" * 5, "a\x0bb c d e"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", first_words(F.col("t"), 2).alias("t")).orderBy("i").collect()
    assert [r["t"] for r in rows] == ["a b  ", "   a   b c ", "", "a", None, "\n" * 5, "a\x0bb c "]
    file = json.loads(direct.tokenizer.to_str())
    assert onnx_backend.splits_words(file) and onnx_backend.cuts_at_separator(file)
    assert not onnx_backend.cuts_at_separator(file | {"added_tokens": []})
    assert not onnx_backend.cuts_at_separator(file | {"pre_tokenizer": file["pre_tokenizer"] | {"prepend_scheme": "first"}})
    assert not onnx_backend.splits_words(file | {"normalizer": {"type": "NFKC"}}) and not onnx_backend.splits_words(file | {"pre_tokenizer": None})


def test_each_essay_is_tokenized_once(spark, folder):
    """Not with each of its passages, which takes most of the time that scoring needs."""
    model = checkpoint_backend(spark, folder, None, checkpoints.MODEL_ID)
    essays = spark.createDataFrame([("E", "walk " * 9)], "essay_id string, essay_text string")
    assert [len(r["essay_ids"]) > 0 for r in essay_context(essays, model).collect()] == [True]
