"""Pluggable text encoders and the batched embedding step.

An encoder has an ``encoder_id``, and ``encode(texts) -> ndarray`` (one row per text).
Two are provided:

- ``TrigramEncoder``: the deterministic hashed-trigram stand-in (no model files).
- ``OnnxSentenceEncoder``: a pretrained sentence model exported to ONNX (for example
  a MiniLM sentence-transformer) with its ``tokenizer.json``. Token embeddings are
  mean-pooled over the attention mask and L2-normalised, as sentence-transformers do.
  The model is loaded once per Python worker, on first use, and reused across tasks.

``embed_texts`` runs an encoder over a DataFrame column with ``mapInPandas``: Arrow
batches in, model batches of ``batch_size`` texts, vectors out. Callers pass distinct
texts, so each text is embedded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from toponorm.functions.trigram import TRIGRAM_ENCODER_ID, trigram_vector_py
from toponorm.session import spread

WINDOWS_AT_ONCE = 64

_LOADED: dict[str, tuple] = {}


class TrigramEncoder:
    """The hashed character-trigram encoder (256 wide)."""

    encoder_id = TRIGRAM_ENCODER_ID

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        return np.stack([trigram_vector_py(t) for t in texts]) if texts else np.zeros((0, 256))


class OnnxSentenceEncoder:
    """A sentence model exported to ONNX, with a Hugging Face ``tokenizer.json``.

    ``model_dir`` holds ``model.onnx`` and ``tokenizer.json``; it must be readable from
    every executor (a shared folder, or files shipped with ``SparkContext.addFile``).
    """

    def __init__(self, model_dir: str, encoder_id: str, max_length: int = 128):
        self.model_dir = model_dir
        self.encoder_id = encoder_id
        self.max_length = max_length

    def _load(self):
        if self.model_dir not in _LOADED:
            import onnxruntime
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(os.path.join(self.model_dir, "tokenizer.json"))
            tokenizer.enable_truncation(self.max_length)
            tokenizer.enable_padding()
            session = onnxruntime.InferenceSession(os.path.join(self.model_dir, "model.onnx"),
                                                   providers=["CPUExecutionProvider"])
            _LOADED[self.model_dir] = (tokenizer, session)
        return _LOADED[self.model_dir]

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """The mean of the token vectors, at unit length. Texts beyond ``max_length`` tokens are
        read in windows of that length, and the mean is over the tokens of all windows."""
        tokenizer, session = self._load()
        windows, owners = [], []
        for owner, encoded in enumerate(tokenizer.encode_batch(list(texts))):
            for window in (encoded, *encoded.overflowing):
                windows.append(window)
                owners.append(owner)
        sums, counts = None, np.zeros(len(texts))
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            part, rows = windows[at:at + WINDOWS_AT_ONCE], owners[at:at + WINDOWS_AT_ONCE]
            ids = np.array([w.ids for w in part], dtype=np.int64)
            mask = np.array([w.attention_mask for w in part], dtype=np.int64)
            feeds = {"input_ids": ids, "attention_mask": mask}
            if any(i.name == "token_type_ids" for i in session.get_inputs()):
                feeds["token_type_ids"] = np.zeros_like(ids)
            tokens = session.run(None, feeds)[0]
            if sums is None:
                sums = np.zeros((len(texts), tokens.shape[2]))
            np.add.at(sums, rows, (tokens * mask[:, :, None].astype(np.float64)).sum(axis=1))
            np.add.at(counts, rows, mask.sum(axis=1))
        pooled = sums / np.maximum(counts, 1e-9)[:, None]
        return pooled / np.maximum(np.linalg.norm(pooled, axis=1, keepdims=True), 1e-12)


def embed_texts(df: DataFrame, text: str, encoder, output: str = "embedding", batch_size: int = 64) -> DataFrame:
    """Add ``output`` (array<double>): the encoder's vector of column ``text`` (null for null)."""
    schema = T.StructType(list(df.schema.fields) + [T.StructField(output, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            vectors: list = [None] * len(pdf)
            present = [i for i, t in enumerate(pdf[text]) if t is not None]
            for start in range(0, len(present), batch_size):
                chunk = present[start:start + batch_size]
                encoded = encoder.encode([pdf[text].iat[i] for i in chunk])
                for i, vec in zip(chunk, encoded):
                    vectors[i] = vec.astype(np.float64).tolist()
            yield pdf.assign(**{output: vectors})

    return spread(df).mapInPandas(run, schema)


def encoder_from_conf(spark) -> object:
    """The encoder a session is configured with: ``toponorm.encoder.modelDir`` (and
    ``toponorm.encoder.id``) for an ONNX sentence model, else the trigram encoder."""
    model_dir = spark.conf.get("toponorm.encoder.modelDir", None)
    if model_dir:
        return OnnxSentenceEncoder(model_dir, spark.conf.get("toponorm.encoder.id", "sentence_model"))
    return TrigramEncoder()
