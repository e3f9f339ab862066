"""Physical plans: cleaning stays on the JVM with filters pushed to the scan, listing scans
read only the columns they need, matches are attached without shuffling the listings, and
Python runs only on distinct values."""

from __future__ import annotations

from pyspark.sql import functions as F

from toponorm.functions.trigram import with_trigram_vector
from toponorm.operators import crawl
from toponorm.plans import cleaning_jobs, matching_jobs
from toponorm.plans.common import CITY_KIND
from toponorm.plans.matching_jobs import attach_matches, listing_texts
from toponorm.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_and_pushes_filters(spark, sf001):
    plan = plan_of(cleaning_jobs.clean_records(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [Or(IsNull(id),Not(In(id, [0,1,14,15]))), IsNotNull(cidade), Not(EqualTo(cidade,))]" in plan


def test_city_matching_reads_two_columns_and_does_not_shuffle_listings(spark, sf001):
    listings = tables.read_listings(spark, sf001).select("row_id", "cidade")
    matches = matching_jobs.match_table(spark, sf001, CITY_KIND, "cidade")
    plan = plan_of(attach_matches(listings, "cidade", matches, "key"))
    assert "ReadSchema: struct<row_id:bigint,cidade:string>" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_encoder_sees_distinct_values_only(spark, sf001):
    listings = tables.read_listings(spark, sf001)
    embedded = with_trigram_vector(listing_texts(listings, "cidade"), "text", "embedding")
    plan = embedded._jdf.queryExecution().optimizedPlan().toString()
    python_at = plan.index("ArrowEvalPython")
    assert "Aggregate" in plan[python_at:]


def test_page_runs_use_no_window(spark, sf001):
    pages = crawl.directory_pages(tables.read_pages(spark, sf001), "https://bairros.example.test/mg/{slug}/bairros/{page}/")
    plan = plan_of(crawl.readable_pages(pages))
    assert "Window" not in plan


def test_attach_keeps_row_count(spark, sf001):
    listings = tables.read_listings(spark, sf001).select("row_id", "cidade")
    matches = matching_jobs.match_table(spark, sf001, CITY_KIND, "cidade")
    attached = attach_matches(listings, "cidade", matches, "key")
    assert attached.count() == listings.count()
    assert attached.where(F.col("cidade").isNotNull() & (F.col("cidade") != "") & F.col("key").isNull()).count() == \
        listings.join(matches.withColumnRenamed("text", "cidade"), "cidade", "left_anti").where(
            F.col("cidade").isNotNull() & (F.col("cidade") != "")).count()
