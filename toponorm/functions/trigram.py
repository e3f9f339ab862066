"""Hashed character-trigram encoder: a deterministic stand-in for a sentence model.

Feature hashing (Weinberger et al., 2009) of character trigrams. The text is folded
(lowercase, NFKD, non-ASCII deleted), stripped of outer whitespace and padded with one
space on each side. Each 3-character window adds 1 to bucket
``int(md5(window)[:8], 16) mod 256``, and the counts are divided by their Euclidean
length unless all are zero. Case, accents and outer spaces do not change the vector;
similar spellings get near vectors. It measures spelling, not meaning.

The encoder is a small per-text helper (fold, windows, md5, counts) run as an
Arrow-batched pandas UDF: jobs call it on distinct texts only, and Spark spreads those
over the executors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions.text import fold_text

TRIGRAM_ENCODER_ID = "trigram256"
TRIGRAM_WIDTH = 256


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _trigram_udf(texts: pd.Series) -> pd.Series:
    return texts.map(trigram_vector_py, na_action="ignore")


def trigram_vector(text: Column | str) -> Column:
    """Trigram vector (array<double>, 256 wide) of raw text; null for null."""
    return _trigram_udf(F.col(text) if isinstance(text, str) else text)


def with_trigram_vector(df: DataFrame, text: str, output: str = "embedding") -> DataFrame:
    """Add ``output``: the trigram vector of column ``text`` (null for null)."""
    return df.withColumn(output, trigram_vector(text))


# Bucket of each trigram seen so far in this Python worker. Folded text is ASCII, so the
# number of distinct trigrams is small and each one is hashed once per worker.
_BUCKETS: dict[str, int] = {}
_MAX_REMEMBERED = 1 << 20


def _bucket(gram: str) -> int:
    bucket = _BUCKETS.get(gram)
    if bucket is None:
        digest = hashlib.md5(gram.encode("utf-8")).digest()
        bucket = int.from_bytes(digest[:4], "big") % TRIGRAM_WIDTH
        if len(_BUCKETS) < _MAX_REMEMBERED:
            _BUCKETS[gram] = bucket
    return bucket


def trigram_vector_py(text: str) -> np.ndarray:
    """The encoder for one text: fold, strip, pad, count trigram buckets, normalise."""
    padded = f" {fold_text(text).strip()} "
    buckets = [_bucket(padded[i:i + 3]) for i in range(len(padded) - 2)]
    counts = np.bincount(buckets, minlength=TRIGRAM_WIDTH).astype(np.float64)
    norm = float(np.sqrt(np.dot(counts, counts)))
    return counts / norm if norm > 0 else counts
