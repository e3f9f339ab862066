"""Jobs around the city dictionary: building it from the municipality payloads, storing
it, auditing it against the listings and against the stored key-vector cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions import text
from toponorm.functions.trigram import TRIGRAM_ENCODER_ID, with_trigram_vector
from toponorm.operators import cleaning, dictionary
from toponorm.operators.joins import lookup_join
from toponorm.plans.common import CITY_KIND, CURRENT_ENCODER, ENCODER_WIDTHS, city_dictionary, city_keys
from toponorm.session import data_job_dir
from toponorm.sources import payloads as payload_source
from toponorm.sources import store, tables

CITY_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ord_fetch_id", T.LongType()),
    T.StructField("ord_pos", T.IntegerType()),
])


def gazetteer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per municipality of every usable payload, in download order."""
    return payload_source.gazetteer_names(tables.read_payloads(spark, data_dir))


def quarantine_bad_payloads(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Payloads that cannot feed the dictionary (error responses, bodies that are not a
    complete JSON array), appended to a quarantine table."""
    bad = payload_source.bad_payloads(tables.read_payloads(spark, data_dir))
    batch = store.commit(bad, location or data_job_dir(spark, data_dir, "quarantine", "payloads"))
    return spark.read.schema(bad.schema).parquet(batch)


def build_city_dictionary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Build the city dictionary and store it as the new snapshot of its table."""
    built = city_dictionary(spark, data_dir)
    return store.replace_snapshot(built, location or data_job_dir(spark, data_dir, "dictionaries", "city"), CITY_DICTIONARY_SCHEMA)


def ensure_city_dictionary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The stored city dictionary when one is committed at ``location``; otherwise build
    it, commit it atomically and return it."""
    location = location or data_job_dir(spark, data_dir, "dictionaries", "city")
    stored = store.read_snapshot(spark, location, CITY_DICTIONARY_SCHEMA)
    if stored is not None:
        return stored
    return store.replace_snapshot(city_dictionary(spark, data_dir), location, CITY_DICTIONARY_SCHEMA)


def city_homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded keys shared by several official names, and the name the dictionary keeps."""
    records = dictionary.city_records(tables.read_payloads(spark, data_dir))
    order = F.struct("fetch_id", "pos")
    per_key = records.groupBy("key").agg(
        F.sort_array(F.collect_set("nome")).alias("names"),
        F.count(F.lit(1)).alias("n_records"),
        F.max_by("nome", order).alias("kept"))
    return (per_key.withColumn("n_names", F.size("names").cast("int"))
            .where(F.col("n_names") >= 2)
            .select("key", "names", "n_names", "n_records", "kept"))


def restore_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null city value replaced by its official spelling when its lookup form is
    a dictionary key; otherwise its lookup form (lowercased, right-trimmed)."""
    listings = tables.read_listings(spark, data_dir).where(F.col("cidade").isNotNull()).select("row_id", "cidade")
    restored = dictionary.lookup_with_fallback(listings, "cidade", city_dictionary(spark, data_dir), "cidade_restaurada")
    return restored.select("row_id", "cidade", "cidade_restaurada")


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listing city values hit a dictionary key exactly: rows and distinct values,
    as two rows ('hit' and 'miss')."""
    listings = tables.read_listings(spark, data_dir)
    per_value = listings.where(F.col("cidade").isNotNull()).groupBy("cidade").agg(F.count(F.lit(1)).alias("_n"))
    keys = city_keys(spark, data_dir).select(F.col("key").alias("_lookup"), F.lit(True).alias("_hit"))
    looked_up = lookup_join(per_value.withColumn("_lookup", text.lookup_key("cidade")), keys, "_lookup")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    totals = looked_up.agg(
        F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).alias("hit_rows"),
        F.count(F.when(hit, F.lit(1))).alias("hit_values"),
        F.coalesce(F.sum(F.when(~hit, F.col("_n"))), F.lit(0)).alias("miss_rows"),
        F.count(F.when(~hit, F.lit(1))).alias("miss_values"))
    outcomes = F.array(
        F.struct(F.lit("hit").alias("outcome"), F.col("hit_rows").cast("bigint").alias("n_rows"),
                 F.col("hit_values").cast("bigint").alias("n_values")),
        F.struct(F.lit("miss").alias("outcome"), F.col("miss_rows").cast("bigint").alias("n_rows"),
                 F.col("miss_values").cast("bigint").alias("n_values")))
    return totals.select(F.inline(outcomes))


def official_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per city after exact dictionary lookup with fallback (no vectors)."""
    listings = tables.read_listings(spark, data_dir)
    kept = cleaning.kept_rows(listings)
    per_value = kept.groupBy("cidade").agg(F.count(F.lit(1)).alias("_n"))
    restored = dictionary.lookup_with_fallback(per_value, "cidade", city_dictionary(spark, data_dir), "city",
                                               hit_column="hit")
    return restored.groupBy("city", "hit").agg(F.sum("_n").alias("n_rows"))


def _stored_city_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_key_vectors(spark, data_dir).where(F.col("kind") == CITY_KIND)


def stale_key_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached city-key vectors whose key is no longer a current dictionary key."""
    stored = _stored_city_vectors(spark, data_dir)
    stale = lookup_join(stored, city_keys(spark, data_dir), "key", how="left_anti")
    return stale.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("encoder_id")).alias("encoders"))


def missing_key_vectors(spark: SparkSession, data_dir: str, encoder_id: str = CURRENT_ENCODER) -> DataFrame:
    """Current dictionary keys with no cached vector for ``encoder_id``."""
    cached = (_stored_city_vectors(spark, data_dir).where(F.col("encoder_id") == encoder_id)
              .select("key").distinct())
    current = city_dictionary(spark, data_dir).select("key", "ord_fetch_id", "ord_pos")
    return lookup_join(current, cached, "key", how="left_anti")


KEY_VECTOR_STORE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("encoder_id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])


def refresh_key_vectors(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Append trigram vectors for current city keys that have none for that encoder.

    The cache is the input key-vector table plus the batches appended at ``location``.
    Existing rows are never changed; the run appends one batch with the missing keys
    and returns it. A second run on the same data finds nothing missing and appends
    nothing.
    """
    location = location or data_job_dir(spark, data_dir, "key_vectors")
    base = tables.read_key_vectors(spark, data_dir).select(
        "kind", "key", "encoder_id", F.col("embedding").cast("array<double>").alias("embedding"))
    appended = store.read_appended(spark, location, KEY_VECTOR_STORE_SCHEMA)
    cached = (base.unionByName(appended)
              .where((F.col("kind") == CITY_KIND) & (F.col("encoder_id") == TRIGRAM_ENCODER_ID))
              .select("key").distinct())
    missing = lookup_join(city_keys(spark, data_dir), cached, "key", how="left_anti")
    rows = with_trigram_vector(missing, "key", "embedding").select(
        F.lit(CITY_KIND).alias("kind"), "key", F.lit(TRIGRAM_ENCODER_ID).alias("encoder_id"), "embedding")
    batch = store.commit(rows, location)
    return spark.read.schema(KEY_VECTOR_STORE_SCHEMA).parquet(batch)


def validate_key_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the stored key-vector cache, per (kind, key, encoder) and problem:
    wrong width, non-finite numbers, non-unit length, repeated entries, unknown encoder."""
    kv = tables.read_key_vectors(spark, data_dir)
    expected = F.create_map(*[x for enc, w in ENCODER_WIDTHS.items() for x in (F.lit(enc), F.lit(w))])
    width = F.try_element_at(expected, F.col("encoder_id"))
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
    all_zero = F.forall(values, lambda x: x == 0)
    flags = kv.select(
        "kind", "key", "encoder_id",
        (width.isNotNull() & (F.size("embedding") != width)).alias("width"),
        (~finite).alias("not_finite"),
        (~F.isnan(length) & (F.abs(length - 1.0) > 0.001) & ~all_zero).alias("length"),
        width.isNull().alias("unknown_encoder"))
    per_entry = flags.groupBy("kind", "key", "encoder_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.max(c).alias(c) for c in ("width", "not_finite", "length", "unknown_encoder")])
    problems = F.filter(F.array(
        F.when(F.col("width"), F.lit("width")),
        F.when(F.col("not_finite"), F.lit("not_finite")),
        F.when(F.col("length"), F.lit("length")),
        F.when(F.col("n_rows") > 1, F.lit("repeated")),
        F.when(F.col("unknown_encoder"), F.lit("unknown_encoder"))), lambda p: p.isNotNull())
    return per_entry.select("kind", "key", "encoder_id", F.explode(problems).alias("problem"), "n_rows")


def dictionary_changes(payloads: DataFrame) -> DataFrame:
    """Per state with at least two usable downloads, how the latest one changes the
    previous one: ``uf, key, change`` ('added', 'dropped' or 'respelled'), ``old_value``,
    ``new_value``, ``old_fetch_id``, ``new_fetch_id``. Within a download a key keeps the
    spelling of its last record, as in the dictionary."""
    usable = (payloads.select("fetch_id", "uf", payload_source.payload_problem(payloads).alias("_problem"))
              .where(F.col("_problem").isNull()).drop("_problem"))
    ranked = usable.withColumn("_rank", F.row_number().over(Window.partitionBy("uf").orderBy(F.desc("fetch_id"))))
    pair = ranked.where(F.col("_rank") <= 2)
    records = dictionary.city_records(payloads).select("fetch_id", "pos", "nome", "key")
    per_key = (records.groupBy("fetch_id", "key").agg(F.max_by("nome", "pos").alias("nome"))
               .join(pair, "fetch_id", "inner"))
    new = per_key.where(F.col("_rank") == 1).select("uf", "key", F.col("nome").alias("new_value"),
                                                    F.col("fetch_id").alias("new_fetch_id"))
    old = per_key.where(F.col("_rank") == 2).select("uf", "key", F.col("nome").alias("old_value"),
                                                    F.col("fetch_id").alias("old_fetch_id"))
    states = pair.groupBy("uf").agg(F.min("fetch_id").alias("_old"), F.max("fetch_id").alias("_new"),
                                    F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 2)
    both = (new.join(old, ["uf", "key"], "full_outer").join(states, "uf", "inner")
            .withColumn("old_fetch_id", F.coalesce("old_fetch_id", "_old"))
            .withColumn("new_fetch_id", F.coalesce("new_fetch_id", "_new")))
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("new_value").isNull(), F.lit("dropped"))
              .when(F.col("old_value") != F.col("new_value"), F.lit("respelled")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("uf", "key", "change", "old_value", "new_value", "old_fetch_id", "new_fetch_id"))


def city_dictionary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, dropped or respelled between the two latest usable downloads of each
    state, so a dictionary refresh can be reviewed before it replaces the stored one."""
    return dictionary_changes(tables.read_payloads(spark, data_dir))
