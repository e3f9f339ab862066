"""Committed tables: snapshots, appends, idempotent batches and reuse of stored dictionaries."""

from __future__ import annotations

import os

from toponorm.plans import dictionary_jobs
from toponorm.sources import store


def test_snapshot_and_append(spark, scratch):
    location = os.path.join(scratch, "t")
    assert store.read_snapshot(spark, location) is None
    store.commit(spark.createDataFrame([(1,)], "x int"), location)
    store.commit(spark.createDataFrame([(2,), (3,)], "x int"), location)
    assert sorted(r.x for r in store.read_snapshot(spark, location).collect()) == [2, 3]
    assert sorted(r.x for r in store.read_appended(spark, location, "x int").collect()) == [1, 2, 3]


def test_uncommitted_batch_is_ignored(spark, scratch):
    location = os.path.join(scratch, "t")
    store.commit(spark.createDataFrame([(1,)], "x int"), location)
    # A batch folder without the commit marker, as a run stopped mid-write leaves it.
    partial = os.path.join(location, "batch=99999999999999999999-deadbeef")
    spark.createDataFrame([(9,)], "x int").write.parquet(partial)
    os.unlink(os.path.join(partial, "_SUCCESS"))
    assert [r.x for r in store.read_snapshot(spark, location).collect()] == [1]


def test_commit_once_is_idempotent(spark, scratch):
    location = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1,)], "x int")
    assert store.commit_once(df, location, "000000000001") is not None
    assert store.commit_once(df, location, "000000000001") is None
    assert store.read_appended(spark, location, "x int").count() == 1


def test_ensure_city_dictionary_builds_once(spark, sf0001, scratch):
    location = os.path.join(scratch, "dict")
    first = sorted(map(tuple, dictionary_jobs.ensure_city_dictionary(spark, sf0001, location).collect()))
    assert len(store.committed_batches(spark, location)) == 1
    again = sorted(map(tuple, dictionary_jobs.ensure_city_dictionary(spark, sf0001, location).collect()))
    assert first == again and len(store.committed_batches(spark, location)) == 1


def test_default_locations_are_per_data_folder(spark, sf0001, sf001):
    small = dictionary_jobs.ensure_city_dictionary(spark, sf0001).count()
    larger = dictionary_jobs.ensure_city_dictionary(spark, sf001).count()
    assert small == dictionary_jobs.city_dictionary(spark, sf0001).count()
    assert larger == dictionary_jobs.city_dictionary(spark, sf001).count()
    assert small != larger
