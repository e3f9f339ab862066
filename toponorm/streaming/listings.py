"""Listing jobs over a stream of arriving listings (Structured Streaming).

Listings are read as a file stream with the declared schema; every job checkpoints its
progress, so a restarted run resumes after the last committed micro-batch:

- ``stream_clean_records``: the row-local cleaning per micro-batch (the all-null column
  census of the batch job needs the whole table and is not applied). Kept rows and
  removed rows with their reason go to two append tables through ``foreachBatch``;
  each micro-batch commits under its batch id, so a replayed batch writes nothing.
- ``stream_normalize_cities``: a stream-static join of the arriving rows with the match
  table of the stored text vectors (computed once, each text matched once), written by
  the file sink, which commits each micro-batch exactly once.
- ``stream_city_counts``: a stateful aggregate (rows and latest change per matched key)
  whose state lives in the checkpoint; each micro-batch replaces the snapshot of the
  running counts.

The jobs use ``trigger(availableNow=True)``: process everything that has arrived, then
stop. The same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions import text
from toponorm.operators import cleaning
from toponorm.operators.joins import lookup_join
from toponorm.plans.cleaning_jobs import CLEAN_COLUMNS
from toponorm.plans.common import CITY_KIND, stored_keys, stored_text_vectors
from toponorm.plans.matching_jobs import MATCH_SCHEMA, match_texts
from toponorm.session import data_job_dir
from toponorm.sources import store
from toponorm.streaming.arrivals import MAX_BYTES_PER_TRIGGER, run_available, table_stream

CLEAN_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_modalidade", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("bairro", T.StringType()),
])
DROPPED_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("reason", T.StringType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("last_update", T.TimestampType()),
])


def listing_stream(spark: SparkSession, data_dir: str, max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """The listings table read as a stream of arriving files, with the declared schema."""
    return table_stream(spark, data_dir, "property_listings", max_bytes_per_trigger)


def stream_clean_records(spark: SparkSession, data_dir: str, output: str | None = None,
                         quarantine: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Clean listings as they arrive; returns the kept rows once everything arrived is processed."""
    output = output or data_job_dir(spark, data_dir, "streams", "clean_records", "output")
    quarantine = quarantine or data_job_dir(spark, data_dir, "streams", "clean_records", "quarantine")
    checkpoint = checkpoint or data_job_dir(spark, data_dir, "streams", "clean_records", "checkpoint")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds two writes; it is read from the source once.
        batch = batch.persist()
        try:
            tag = f"{batch_id:012d}"
            store.commit_once(cleaning.clean_records(batch).select(*CLEAN_COLUMNS), output, tag)
            store.commit_once(cleaning.dropped_rows(batch), quarantine, tag)
        finally:
            batch.unpersist()

    run_available(listing_stream(spark, data_dir).writeStream.foreachBatch(write_batch), checkpoint)
    return store.read_appended(spark, output, CLEAN_SCHEMA)


def stored_city_matches(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Match table of every stored text vector to its nearest stored city key, committed."""
    vectors = stored_text_vectors(spark, data_dir)
    matches = match_texts(vectors.select("text"), vectors, stored_keys(spark, data_dir, CITY_KIND))
    return store.replace_snapshot(matches, location or data_job_dir(spark, data_dir, "matches", "stored_city_all"), MATCH_SCHEMA)


def _with_city_key(spark: SparkSession, data_dir: str, stream: DataFrame, titled: bool = False) -> DataFrame:
    matches = stored_city_matches(spark, data_dir).where(F.col("text") != "")
    key = text.title_letters(F.col("key")) if titled else F.col("key")
    return lookup_join(stream, matches.select(F.col("text").alias("cidade"), key.alias("_key")), "cidade")


def stream_normalize_cities(spark: SparkSession, data_dir: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Match the city of listings as they arrive, writing each enriched row exactly once."""
    output = output or data_job_dir(spark, data_dir, "streams", "normalize_cities", "output")
    checkpoint = checkpoint or data_job_dir(spark, data_dir, "streams", "normalize_cities", "checkpoint")
    stream = listing_stream(spark, data_dir).select("row_id", "cidade")
    enriched = _with_city_key(spark, data_dir, stream, titled=True).select(
        "row_id", "cidade", F.col("_key").alias("cidade_estimada"))
    run_available(enriched.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(enriched.schema).parquet(output)


def stream_city_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Running listing counts per matched city key (null for rows without a match), with
    the latest change time; state is checkpointed, so a restart never double counts."""
    output = output or data_job_dir(spark, data_dir, "streams", "city_counts", "output")
    checkpoint = checkpoint or data_job_dir(spark, data_dir, "streams", "city_counts", "checkpoint")
    stream = listing_stream(spark, data_dir).select("row_id", "cidade", "updated_at")
    counts = (_with_city_key(spark, data_dir, stream)
              .groupBy(F.col("_key").alias("key"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.max("updated_at").alias("last_update")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.commit_once(batch, output, f"{batch_id:012d}")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)
    return store.read_snapshot(spark, output, COUNTS_SCHEMA)
