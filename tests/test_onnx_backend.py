"""The ONNX backend scores through Spark exactly like the model it was exported from.

The checkpoint folder is built here: each fold's stand-in encoder table exported as an ONNX
Gather graph, its head as an .npz file, and a word-level tokenizer whose vocabulary gives
every word its stand-in id.
"""

import os

import numpy as np
import pytest

from quillspark.backends import onnx as onnx_backend
from quillspark.backends.standin import head_weights, hidden_table, token_id, tokens
from quillspark.operators.scoring import fold_zero_columns, long_fold_columns, score_passages
from tests.onnx_export import gather_encoder
from tests.test_standin_model import ESSAY, EXPECTED

pytestmark = pytest.mark.skipif(not onnx_backend.available(), reason="onnxruntime or tokenizers missing")


def build_checkpoint(folder, texts):
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import WhitespaceSplit

    vocab = {"[PAD]": 0, "[CLS]": 1, "[SEP]": 2}
    for text in texts:
        for tok in tokens(text):
            vocab.setdefault(tok, token_id(tok))
    # Ids may repeat across words (hashing); WordLevel only needs word -> id.
    tokenizer = Tokenizer(WordLevel(vocab, unk_token="[PAD]"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(os.path.join(folder, "tokenizer.json"))
    for fold in range(3):
        with open(os.path.join(folder, f"fold-{fold}.onnx"), "wb") as fh:
            fh.write(gather_encoder(hidden_table(fold)))
        weight, bias = head_weights(fold)
        np.savez(os.path.join(folder, f"fold-{fold}.head.npz"), weight=weight, bias=bias)
    return folder


def test_onnx_backend_matches_hand_values(spark, tmp_path):
    folder = build_checkpoint(str(tmp_path), [ESSAY])
    model = onnx_backend.OnnxBackend(folder, name="exported-standin")
    passages = spark.createDataFrame(
        [("d1", "ESSAY1", 0, "Cars pollute.", "Claim"), ("d2", "ESSAY1", 1, "We should walk.", "Position")],
        "discourse_id string, essay_id string, seq int, discourse_text string, discourse_type string")
    essays = spark.createDataFrame([("ESSAY1", ESSAY)], "essay_id string, essay_text string")
    scored = score_passages(passages, essays, model, folds=(0, 1, 2))
    longs = {(r.discourse_id, r.fold): (r.Ineffective, r.Adequate, r.Effective)
             for r in long_fold_columns(scored, (0, 1, 2)).collect()}
    for d, values in EXPECTED.items():
        for fold in range(3):
            assert longs[(d, fold)] == pytest.approx(values[fold], abs=1e-6)
    assert fold_zero_columns(scored).count() == 2


def test_checkpoint_named_in_score_models_drives_a_job(spark, tmp_path):
    from quillspark.backends import StandinModel
    from quillspark.plans import corpus
    from quillspark.plans.common import checkpoint_backend
    from tests.helpers import T0, passage, write_tables

    essays = {"E1": "Cars pollute.\nWe should walk.", "E2": "Buses help. Trains help more."}
    rows = [passage("d1", "E1", 0, "Cars pollute."), passage("d2", "E1", 1, "We should walk."),
            passage("d3", "E2", 0, "Buses help."), passage("d4", "E2", 1, "Trains help more.")]
    models = [("m1", k, "exported-standin", 512, 16, f"models/m1/fold-{k}.onnx", T0) for k in range(3)]
    tables_dir = write_tables(spark, str(tmp_path / "tables"), passages=rows, score_models=models,
                              essay_files=[(f"{k}.txt", v, T0) for k, v in essays.items()])
    root = tmp_path / "checkpoints"
    os.makedirs(root / "models" / "m1")
    build_checkpoint(str(root / "models" / "m1"), [*essays.values(), *(r[3] for r in rows)])
    model = checkpoint_backend(spark, tables_dir, str(root), "m1")
    assert model.folds == (0, 1, 2)
    real = {r.discourse_id: r for r in corpus.score_ensemble(spark, tables_dir, model=model).collect()}
    stand_in = {r.discourse_id: r for r in corpus.score_ensemble(spark, tables_dir, model=StandinModel()).collect()}
    for d, r in stand_in.items():
        assert (real[d].Ineffective, real[d].Adequate, real[d].Effective) == \
            pytest.approx((r.Ineffective, r.Adequate, r.Effective), abs=1e-6)


def test_typed_essays_uploads_and_tokens_take_a_checkpoint(spark, tmp_path):
    from quillspark.backends import StandinModel
    from quillspark.plans import corpus, submissions, uploads
    from quillspark.streaming import jobs
    from tests.helpers import T0, passage, write_tables

    texts = ["Cars pollute.", "We should walk."]
    # A made-up request and upload with the same two passages.
    body = '{"essay_id": "E1", "entries": [{"discourse": "Cars pollute."}, {"discourse": "We should walk."}]}'
    upload = "discourse_id,essay_id,discourse_text,discourse_type\nd1,E1,Cars pollute.,Claim\nd2,E1,We should walk.,Claim\n"
    tables_dir = write_tables(spark, str(tmp_path / "tables"), passages=[passage(f"d{i}", "E1", i, t) for i, t in enumerate(texts)],
                              essay_files=[("E1.txt", "\n".join(texts), T0)], submission_log=[("r1", T0, body)],
                              upload_files=[("u1", "u.csv", T0, upload)])
    os.makedirs(tmp_path / "checkpoint")
    model = onnx_backend.OnnxBackend(build_checkpoint(str(tmp_path / "checkpoint"), texts))
    for job in (submissions.score_submissions, uploads.score_uploads, jobs.stream_submissions):
        got, want = ({r.seq: (r.Ineffective, r.Adequate, r.Effective) for r in job(spark, tables_dir, model=m).collect()}
                     for m in (model, StandinModel()))
        assert len(got) == 2 and all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
    got, want = ({r.seq: (r.ids, r.mask, r.n_tokens) for r in corpus.tokenize(spark, tables_dir, model=m).collect()}
                 for m in (model, StandinModel()))
    assert len(got) == 2 and got == want


def test_texts_are_tokenized_one_at_a_time(monkeypatch):
    class Alone:
        """A tokenizer that takes no batches."""

        def encode(self, text, add_special_tokens):
            assert not add_special_tokens
            return type("Encoding", (), {"ids": [len(w) for w in text.split()]})

    monkeypatch.setattr(onnx_backend.OnnxBackend, "_tokenizer", lambda self: Alone())
    model = onnx_backend.OnnxBackend("made-up")
    assert model.token_ids(["a bb ccc", None, ""], 2) == [[1, 2], None, []]
    assert model.token_ids(["a bb ccc"], None) == [[1, 2, 3]]
