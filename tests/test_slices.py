"""Large Arrow batches are worked through a few rows at a time, with the same results."""

import json

import numpy as np
import pyarrow as pa
import pytest

from quillspark.backends.standin import StandinModel
from quillspark.operators import inference
from quillspark.session import SLICE_ROWS
from quillspark.sources import discourses, submissions, uploads

ROWS = 2 * SLICE_ROWS + 3
TEXTS = [None if i == 5 else f"word{i} " * (i % 7) for i in range(ROWS)]


class Watched(StandinModel):
    """Fails when it gets more rows at once than a slice has."""

    def token_ids(self, texts, limit):
        assert len(texts) <= SLICE_ROWS
        return super().token_ids(texts, limit)

    def pooled(self, values, offsets, fold):
        assert len(offsets) <= SLICE_ROWS + 1
        return super().pooled(values, offsets, fold)


def test_inputs_are_encoded_in_slices():
    texts = [t or "" for t in TEXTS]
    got = inference.encode_udf(Watched(), False).func(pa.array(texts)).to_pylist()
    assert [r["ids"][1 : 1 + r["n_tokens"]] for r in got] == StandinModel().token_ids(texts, None)


def test_vectors_are_pooled_in_slices():
    ids = pa.array([[1, 3 + i, 2, 0] for i in range(ROWS)], pa.list_(pa.int32()))
    mask = pa.array([[1, 1, 1, 0]] * ROWS, pa.list_(pa.int32()))
    got = inference.embed_udf(Watched(), 0).func(ids, mask).to_pylist()
    flat = np.array([x for i in range(ROWS) for x in (1, 3 + i, 2)])
    assert got == StandinModel().pooled(flat, np.arange(ROWS + 1) * 3, 0).tolist()


@pytest.mark.parametrize("folds", [(0,), (0, 1, 2)])
def test_inputs_are_scored_in_slices(folds):
    texts = [t or "" for t in TEXTS]
    got = inference.score_udf(Watched(), folds, False).func(pa.array(texts)).to_pylist()
    assert np.shape(got) == (ROWS, len(folds), 3)
    for i in (0, SLICE_ROWS, ROWS - 1):
        alone = inference.score_udf(StandinModel(), folds, False).func(pa.array(texts[i : i + 1])).to_pylist()
        assert np.allclose(got[i], alone[0], rtol=1e-12, atol=0)


def test_uploads_are_parsed_in_slices(monkeypatch):
    sizes, parse = [], uploads._parsed
    monkeypatch.setattr(uploads, "_parsed", lambda some: sizes.append(len(some)) or parse(some))
    got = uploads.parse_csv.func(pa.array([f"a,b\n{i},\n" for i in range(ROWS)])).to_pylist()
    assert max(sizes) <= SLICE_ROWS and [r["records"][0]["fields"] for r in got] == [[str(i), None] for i in range(ROWS)]


def test_request_bodies_are_judged_in_slices(monkeypatch):
    # Made-up requests.
    bodies = [json.dumps({"essay_id": str(i), "entries": [{"discourse": "x"}]}) for i in range(ROWS)]
    sizes, cut = [], submissions.by_slices
    monkeypatch.setattr(submissions, "by_slices", lambda work, *columns: cut(lambda some: sizes.append(len(some)) or work(some), *columns))
    assert [r["essay_id"] for r in submissions.judge_bodies.func(pa.array(bodies)).to_pylist()] == [str(i) for i in range(ROWS)]
    assert max(sizes) <= SLICE_ROWS


def test_essays_are_tokenized_in_slices():
    got = inference.token_ids_udf(Watched(), 9).func(pa.array(TEXTS)).to_pylist()
    assert got == StandinModel().token_ids(TEXTS, 9)


def test_chunks_of_a_file_become_text_one_at_a_time():
    class Batch:
        """A batch that can only be turned into Python objects by single rows."""

        def __init__(self, batch):
            self.batch = batch

        def __len__(self):
            return len(self.batch)

        def slice(self, at, n):
            assert n == 1
            return self.batch.slice(at, n)

    head = "discourse_id,essay_id,discourse_text,discourse_type"
    chunk = {"file": "f", "text": "a,E,t,Claim\n", "inside": False, "header": head, "first": False, "whole": False}
    rows = pa.RecordBatch.from_pylist([chunk | {"place": i} for i in range(3)])
    assert [b["place"].to_pylist() for b in discourses._records(iter([Batch(rows)]))] == [[0], [2], [4]]


def test_records_of_a_chunk_leave_a_few_at_a_time():
    # Made-up records of two essays.
    text = "".join(f"d{i},E{i % 2},t,Claim\n" for i in range(ROWS))
    chunk = {"file": "f", "place": 0, "text": text, "inside": False, "header": "discourse_id,essay_id,discourse_text,discourse_type", "first": False, "whole": False}
    batches = list(discourses._records(iter([pa.RecordBatch.from_pylist([chunk])])))
    assert max(map(len, batches)) <= SLICE_ROWS
    rows = [r for b in batches for r in b.to_pylist()]
    assert [(r["discourse_id"], r["nth"]) for r in rows] == [(f"d{i}", i // 2) for i in range(ROWS)]
