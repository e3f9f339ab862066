"""Lookup joins: broadcast when small, hot keys split off when not; same rows as a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import row_bag
from toponorm.operators.joins import fits_broadcast, hot_keys, lookup_join


@pytest.fixture()
def skewed(spark):
    # A third of the rows share one key, the rest spread over 500 keys; some keys have no lookup row.
    big = spark.range(0, 30000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("k"))
    small = spark.range(0, 450).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    return big, small


def test_hot_key_is_found(skewed):
    big, _ = skewed
    assert (7,) in hot_keys(big, ["k"], fraction=0.2, min_share=0.05)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [100, 1_000_000])
def test_same_rows_as_plain_join(skewed, how, limit):
    big, small = skewed
    expected = big.join(small, "k", how)
    got = lookup_join(big, small, "k", how=how, limit=limit).select(*expected.columns)
    assert row_bag(got.collect()) == row_bag(expected.collect())


def test_large_lookup_tables_are_not_sent_through_the_driver(spark):
    texts = spark.range(400).select("id", F.repeat(F.lit("x"), F.lit(100_000)).alias("text"))
    assert fits_broadcast(texts.limit(100))
    assert not fits_broadcast(texts)
