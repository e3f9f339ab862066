"""The ONNX sentence-model encoder on a tiny model written for the test.

The model is a single Gather of token embeddings (a made-up 6-token vocabulary, 3 wide),
encoded as ONNX protobuf by hand, with a word-level tokenizer; the encoder must mean-pool
the token vectors over the attention mask and normalise them.
"""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest

from toponorm.functions.encoders import OnnxSentenceEncoder, embed_texts

VOCAB = ["[PAD]", "[UNK]", "sao", "paulo", "rio", "claro"]
TABLE = np.array([[0, 0, 0], [1, 1, 1], [1, 0, 0], [0, 2, 0], [0, 0, 3], [1, 1, 0]], dtype=np.float32)


def _varint(n: int) -> bytes:
    out = b""
    while True:
        byte, n = n & 0x7F, n >> 7
        out += bytes([byte | (0x80 if n else 0)])
        if not n:
            return out


def _int(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _bytes(field: int, value: bytes) -> bytes:
    return _varint((field << 3) | 2) + _varint(len(value)) + value


def _str(field: int, value: str) -> bytes:
    return _bytes(field, value.encode("utf-8"))


def _value_info(name: str, elem_type: int, dims: list) -> bytes:
    shape = b"".join(_bytes(1, _str(2, d) if isinstance(d, str) else _int(1, d)) for d in dims)
    tensor_type = _int(1, elem_type) + _bytes(2, shape)
    return _str(1, name) + _bytes(2, _bytes(1, tensor_type))


def write_tiny_model(folder: str) -> None:
    table = (_int(1, TABLE.shape[0]) + _int(1, TABLE.shape[1]) + _int(2, 1) + _str(8, "table")
             + _bytes(9, struct.pack(f"<{TABLE.size}f", *TABLE.ravel())))
    node = _str(1, "table") + _str(1, "input_ids") + _str(2, "tokens") + _str(3, "gather") + _str(4, "Gather")
    graph = (_bytes(1, node) + _str(2, "tiny") + _bytes(5, table)
             + _bytes(11, _value_info("input_ids", 7, ["batch", "length"]))
             + _bytes(11, _value_info("attention_mask", 7, ["batch", "length"]))
             + _bytes(12, _value_info("tokens", 1, ["batch", "length", 3])))
    model = _int(1, 8) + _bytes(8, _str(1, "") + _int(2, 13)) + _bytes(7, graph)
    with open(os.path.join(folder, "model.onnx"), "wb") as handle:
        handle.write(model)
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import Whitespace
    tokenizer = Tokenizer(WordLevel({w: i for i, w in enumerate(VOCAB)}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.save(os.path.join(folder, "tokenizer.json"))


def expected(text: str) -> np.ndarray:
    ids = [VOCAB.index(w) if w in VOCAB else 1 for w in text.split()]
    pooled = TABLE[ids].astype(np.float64).mean(axis=0)
    return pooled / np.linalg.norm(pooled)


def test_onnx_encoder_pools_and_normalises(spark, scratch):
    pytest.importorskip("onnxruntime")
    pytest.importorskip("tokenizers")
    write_tiny_model(scratch)
    encoder = OnnxSentenceEncoder(scratch, "tiny")
    texts = ["sao paulo", "rio claro", "sao", "sao rio claro paulo"]
    got = encoder.encode(texts)
    assert np.allclose(got, np.stack([expected(t) for t in texts]), atol=1e-6)
    df = spark.createDataFrame([(t,) for t in texts + [None]], "text string")
    rows = {r.text: r.embedding for r in embed_texts(df, "text", encoder, batch_size=2).collect()}
    assert rows[None] is None
    for t in texts:
        assert np.allclose(rows[t], expected(t), atol=1e-6)


def test_normalize_places_uses_the_configured_model(spark, sf0001, scratch):
    pytest.importorskip("onnxruntime")
    pytest.importorskip("tokenizers")
    from toponorm.plans import places
    from toponorm.sources import store

    os.makedirs(f"{scratch}/model")
    write_tiny_model(f"{scratch}/model")
    settings = {"toponorm.encoder.modelDir": f"{scratch}/model", "toponorm.encoder.id": "tiny"}
    locations = {name: f"{scratch}/{name}" for name in ("output", "city_dictionary_location", "neighborhood_dictionary_location", "key_store_location")}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = places.normalize_places(spark, sf0001, **locations).collect()
        assert rows and all(r.cidade_estimada is not None for r in rows)
        batches = store.committed_batches(spark, locations["key_store_location"])
        assert batches
        places.normalize_places(spark, sf0001, **locations)
        assert store.committed_batches(spark, locations["key_store_location"]) == batches
    finally:
        for name in settings:
            spark.conf.unset(name)
