"""Fine-tuned checkpoints exported to ONNX, run with onnxruntime.

A checkpoint folder holds, per fold ``k``:

    fold-<k>.onnx       encoder graph: inputs ``input_ids`` and ``attention_mask`` (int64,
                        batch x tokens), output ``last_hidden_state`` (batch x tokens x hidden)
    fold-<k>.head.npz   the fold's linear head: ``weight`` (3 x hidden), ``bias`` (3)

and one ``tokenizer.json`` (a ``tokenizers`` file).  The files lie in a folder that all workers see, or
travel with the session (``ship_checkpoint``).  Special ids follow the encoder's
vocabulary: [CLS] 1, [SEP] 2, [PAD] 0.  Pooling (masked mean), head, softmax and fold
averaging are the shared ones, so only the encoder differs from the stand-in model.

The tokenizer file tells whether the backend is separable.  If tokens could span the separator, jobs give it the
joined model input string.  Sessions are built once per worker process and cached.
"""

from __future__ import annotations

import hashlib
import importlib.util
import json
import os
import re
import tempfile

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from quillspark.backends.base import SEP_ID, Backend
from quillspark.schemas import SEP_TOKEN

_SESSIONS: dict[str, object] = {}
_TOKENIZERS: dict[str, object] = {}
_HEADS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def available() -> bool:
    """True when onnxruntime and tokenizers can be imported."""
    return all(importlib.util.find_spec(m) is not None for m in ("onnxruntime", "tokenizers"))


def ship_checkpoint(files: DataFrame) -> dict[str, str]:
    """Send a checkpoint's files, rows of (``path``, ``content``), to every executor; returns the shipped name of each path.

    The driver takes one file at a time. Spark copies it once to each executor, also to those that join later.
    """
    spark, names = files.sparkSession, {}
    folder = tempfile.mkdtemp(prefix="quillspark-model-")
    for row in files.select("path", "content").toLocalIterator():
        name = f"{hashlib.sha256(row['content']).hexdigest()[:16]}-{os.path.basename(row['path'])}"
        if not os.path.exists(SparkFiles.get(name)):
            with open(os.path.join(folder, name), "wb") as out:
                out.write(row["content"])
            spark.sparkContext.addFile(os.path.join(folder, name))
        names[row["path"]] = name
    return names


def splits_words(tokenizer: dict) -> bool:
    """Whether a ``tokenizers`` file cuts text at spaces, tabs and line ends before it looks for tokens, and never drops a word."""
    steps = tokenizer.get("normalizer") or {"type": "Sequence", "normalizers": []}
    steps, to_space = steps.get("normalizers", [steps]), set()
    for step in steps:
        if step["type"] == "Replace" and step["content"] == " ":
            pattern = step["pattern"].get("Regex") or re.escape(step["pattern"]["String"])
            to_space |= {x for x in "\t\n\r" if re.fullmatch(pattern, x)}
        elif step["type"] not in ("NFC", "NFKC", "Lowercase", "Strip"):
            return False
    before = tokenizer.get("pre_tokenizer") or {}
    return before.get("type") == "WhitespaceSplit" or (before.get("type") == "Metaspace" and before.get("split", False) and len(to_space) == 3)


def cuts_at_separator(tokenizer: dict) -> bool:
    """Whether a ``tokenizers`` file takes the separator out of a text before all other steps, and treats what follows like a new text."""
    added, before = tokenizer.get("added_tokens") or [], tokenizer.get("pre_tokenizer") or {}
    found = [t for t in added if t["content"] == SEP_TOKEN and t["id"] == SEP_ID]
    return (any(not (t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"]) for t in found)
            and not any(re.search(r"\s", t["content"]) for t in added) and before.get("prepend_scheme", "always") == "always")


class OnnxBackend(Backend):
    """One ONNX encoder and one linear head per fold, with a ``tokenizers`` tokenizer."""

    def __init__(self, folder: str, name: str = "checkpoint", folds: tuple[int, ...] = (0, 1, 2),
                 max_length: int = 512, batch_size: int = 16, threads: int = 1, shipped: dict[str, str] | None = None):
        self.folder = folder
        self.name = name
        self.folds = tuple(folds)
        self.max_length = max_length
        self.batch_size = batch_size
        self.threads = threads
        self.shipped = shipped

    def spec(self) -> tuple:
        return (type(self).__name__, self.folder, self.folds, self.max_length, self.batch_size)

    def _path(self, fname: str) -> str:
        path = os.path.join(self.folder, fname)
        return SparkFiles.get(self.shipped[path]) if self.shipped else path

    def _tokenizer_file(self) -> dict:
        with open(self._path("tokenizer.json"), encoding="utf-8") as file:
            return json.load(file)

    @property
    def by_words(self) -> bool:
        return splits_words(self._tokenizer_file())

    @property
    def separable(self) -> bool:
        return self.by_words and cuts_at_separator(self._tokenizer_file())

    def _tokenizer(self):
        path = self._path("tokenizer.json")
        if path not in _TOKENIZERS:
            from tokenizers import Tokenizer

            _TOKENIZERS[path] = Tokenizer.from_file(path)
        return _TOKENIZERS[path]

    def _session(self, fold: int):
        path = self._path(f"fold-{fold}.onnx")
        if path not in _SESSIONS:
            import onnxruntime as ort

            opts = ort.SessionOptions()
            opts.intra_op_num_threads = self.threads
            _SESSIONS[path] = ort.InferenceSession(path, sess_options=opts, providers=["CPUExecutionProvider"])
        return _SESSIONS[path]

    def token_ids(self, texts: list, limit: int | None) -> list[list[int]]:
        tok = self._tokenizer()
        # One text at a time, since a batch keeps the details of all its tokens and runs on threads of its own.
        return [None if t is None else tok.encode(t, add_special_tokens=False).ids[:limit] for t in texts]

    def hidden(self, ids: np.ndarray, mask: np.ndarray, fold: int) -> np.ndarray:
        session = self._session(fold)
        (state,) = session.run(["last_hidden_state"], {"input_ids": ids.astype(np.int64),
                                                       "attention_mask": mask.astype(np.int64)})
        return state.astype(np.float64)

    def head(self, fold: int) -> tuple[np.ndarray, np.ndarray]:
        path = self._path(f"fold-{fold}.head.npz")
        if path not in _HEADS:
            with np.load(path) as data:
                _HEADS[path] = (data["weight"].astype(np.float64), data["bias"].astype(np.float64))
        return _HEADS[path]

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("folder", "name", "folds", "max_length", "batch_size", "threads", "shipped")}

    def __setstate__(self, state):
        self.__init__(**state)
