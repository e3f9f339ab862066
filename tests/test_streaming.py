"""Streaming jobs resume from their checkpoint: a second run after new files arrive
processes only the new rows, and the result equals one batch run over everything."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from toponorm.plans import cleaning_jobs
from toponorm.sources import store, tables
from toponorm.streaming import listings as streams

OTHER_TABLES = ("municipality_payloads", "neighborhood_pages", "key_vectors", "text_vectors")


def arriving_tables(spark, source: str, target: str):
    """A data folder whose listings table is a folder of part files; returns a function
    that delivers the second half of the listings as a new file."""
    os.makedirs(target, exist_ok=True)
    for name in OTHER_TABLES:
        shutil.copy(tables.table_path(source, name), tables.table_path(target, name))
    listings = tables.read_listings(spark, source)
    folder = tables.table_path(target, "property_listings")
    staging = os.path.join(target, "_staging")
    listings.where(F.col("row_id") % 2 == 0).coalesce(1).write.parquet(os.path.join(staging, "a"))
    listings.where(F.col("row_id") % 2 == 1).coalesce(1).write.parquet(os.path.join(staging, "b"))
    os.makedirs(folder)

    def deliver(part: str) -> None:
        src = next(f for f in os.listdir(os.path.join(staging, part)) if f.endswith(".parquet"))
        shutil.copy(os.path.join(staging, part, src), os.path.join(folder, f"part-{part}.parquet"))

    return deliver


def test_stream_clean_records_resumes(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    deliver = arriving_tables(spark, sf0001, data)
    out, quarantine, ckpt = (os.path.join(scratch, n) for n in ("out", "quarantine", "ckpt"))
    deliver("a")
    first = streams.stream_clean_records(spark, data, out, quarantine, ckpt).count()
    deliver("b")
    result = streams.stream_clean_records(spark, data, out, quarantine, ckpt)
    streams.stream_clean_records(spark, data, out, quarantine, ckpt)
    expected = cleaning_jobs.clean_records(spark, sf0001).collect()
    assert 0 < first < len(expected)
    assert_same_rows(result.collect(), expected, "stream_clean_records")


def test_stream_city_counts_resume_without_double_counting(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    deliver = arriving_tables(spark, sf0001, data)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    deliver("a")
    streams.stream_city_counts(spark, data, out, ckpt)
    deliver("b")
    counts = {r.key: r.n_rows for r in streams.stream_city_counts(spark, data, out, ckpt).collect()}
    listings = tables.read_listings(spark, sf0001).count()
    assert sum(counts.values()) == listings
    batch = streams.stored_city_matches(spark, sf0001).where(F.col("text") != "")
    joined = (tables.read_listings(spark, sf0001)
              .join(batch.withColumnRenamed("text", "cidade"), "cidade", "left")
              .groupBy("key").count())
    assert counts == {r.key: r["count"] for r in joined.collect()}


def test_files_that_arrived_together_are_counted_together(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    deliver = arriving_tables(spark, sf0001, data)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    deliver("a")
    deliver("b")
    counts = streams.stream_city_counts(spark, data, out, ckpt)
    assert sum(r.n_rows for r in counts.collect()) == tables.read_listings(spark, sf0001).count()
    assert len(store.committed_batches(spark, out)) == 1


def test_stream_normalize_cities_writes_each_row_once(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    deliver = arriving_tables(spark, sf0001, data)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    deliver("a")
    streams.stream_normalize_cities(spark, data, out, ckpt)
    deliver("b")
    result = streams.stream_normalize_cities(spark, data, out, ckpt)
    rows = result.collect()
    assert len(rows) == len({r.row_id for r in rows}) == tables.read_listings(spark, sf0001).count()


def test_cities_of_files_that_arrived_together_are_looked_up_once(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    deliver = arriving_tables(spark, sf0001, data)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    deliver("a")
    deliver("b")
    assert streams.stream_normalize_cities(spark, data, out, ckpt).count() == tables.read_listings(spark, sf0001).count()
    assert [name for name in os.listdir(os.path.join(ckpt, "commits")) if name.isdigit()] == ["0"]


def test_stream_lookup_beyond_broadcast_limit(spark, sf0001, scratch):
    from toponorm.operators.joins import lookup_join

    stream = streams.listing_stream(spark, sf0001).select("row_id", "cidade")
    lookup = tables.read_listings(spark, sf0001).select("cidade").distinct().withColumn("seen", F.lit(True))
    joined = lookup_join(stream, lookup, "cidade", limit=1)
    out = os.path.join(scratch, "out")
    query = (joined.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(out).count() == tables.read_listings(spark, sf0001).count()
