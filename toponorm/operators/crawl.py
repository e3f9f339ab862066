"""Crawled directory pages: the current fetch per URL, each city's page run, its names.

The directory lists a city's neighborhoods on pages 1, 2, ... and a crawler reads pages
until the first page that has no cards (or does not exist). Over a table of fetched
pages that rule becomes: for each city slug, ``k`` is the smallest ``n >= 1`` such that
page ``n`` is missing or has no cards, and the readable run is pages ``1 .. k-1``.

``k`` is computed without sorting any city's pages in one task: the candidates for
``k`` are page 1 (when page 1 is not a page with cards) and ``n + 1`` for every page
``n`` with cards whose successor is not a page with cards. Both are anti-joins on the
unique ``(slug, page)`` key, and ``k`` is their per-slug minimum, a partial aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toponorm.functions.html_cards import page_cards
from toponorm.operators.joins import lookup_join, reused


def url_pattern(template: str) -> str:
    """A regex with groups (slug, page) for URLs made from ``template`` ({slug}, {page})."""
    head, rest = template.split("{slug}")
    middle, tail = rest.split("{page}")
    return "^" + re.escape(head) + "([^/]+)" + re.escape(middle) + "([1-9][0-9]*)" + re.escape(tail) + "$"


def page_url(template: str, slug: Column, page: Column) -> Column:
    """URL of page ``page`` of ``slug`` from a template with {slug} and {page}."""
    head, rest = template.split("{slug}")
    middle, tail = rest.split("{page}")
    return F.concat(F.lit(head), slug, F.lit(middle), page.cast("string"), F.lit(tail))


def latest_fetch(pages: DataFrame) -> DataFrame:
    """One row per URL: the fetch with the greatest ``fetched_at``, plus ``fetches``, the
    number of rows for the URL. Rows equal in (url, fetched_at) are copies."""
    latest = F.max_by(F.struct("fetched_at", "http_status", "html"), F.col("fetched_at"))
    return (pages.where(F.col("url").isNotNull())
            .groupBy("url")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("fetches"))
            .select("url", "_latest.fetched_at", "_latest.http_status", "_latest.html", "fetches"))


def page_problem(html: Column, http_status: Column) -> Column:
    """Why a fetched page cannot be trusted as complete ('http_status', 'empty',
    'truncated'), or null when it is usable."""
    trimmed = F.regexp_replace(html, r"[\t\n\x0B\f\r\x1C-\x1F \x85\p{Z}]+\z", "")
    return (F.when(http_status.isNull() | (http_status != 200), F.lit("http_status"))
            .when(html.isNull() | ~html.rlike(r"[^\t\n\x0B\f\r\x1C-\x1F \x85\p{Z}]"), F.lit("empty"))
            .when(~F.lower(trimmed).endswith("</html>"), F.lit("truncated")))


def bad_pages(pages: DataFrame) -> DataFrame:
    """Fetched pages that are not usable, one row per (url, fetched_at), with ``reason``."""
    flagged = pages.select("url", "fetched_at", "http_status",
                           page_problem(F.col("html"), F.col("http_status")).alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["url", "fetched_at"])


def directory_pages(pages: DataFrame, template: str) -> DataFrame:
    """The current fetch of every directory URL, with ``slug``, ``page``, ``cards`` (names,
    null entries for cards without a name), ``n_cards`` and ``problem`` (why the fetch is
    not trustworthy, or null). Other URLs are left out, as are page numbers with leading zeros
    or beyond an int.

    Each page is parsed once: the parsed table (without the page bodies) is kept for the
    several steps that read it."""
    pattern = url_pattern(template)
    current = latest_fetch(pages)
    parsed = (current.where(F.col("url").rlike(pattern))
              .withColumn("slug", F.regexp_extract("url", pattern, 1))
              .withColumn("page", F.regexp_extract("url", pattern, 2).try_cast("int")).where("page is not null"))
    with_cards = parsed.withColumn("cards", F.coalesce(page_cards(F.col("html")), F.array().cast("array<string>")))
    with_problem = with_cards.withColumn("problem", page_problem(F.col("html"), F.col("http_status")))
    return reused(with_problem.withColumn("n_cards", F.size("cards").cast("int")).drop("html"))


def page_fetches(pages: DataFrame, template: str) -> DataFrame:
    """Every fetch of a directory page, older ones included: ``slug``, ``page``, ``fetched_at`` and
    ``has_cards``. Other URLs and fetches without a time are left out. Works on a stream too."""
    pattern = url_pattern(template)
    found = (pages.where(F.col("url").rlike(pattern) & F.col("fetched_at").isNotNull())
             .select(F.regexp_extract("url", pattern, 1).alias("slug"),
                     F.regexp_extract("url", pattern, 2).try_cast("int").alias("page"), "fetched_at", "html"))
    has_cards = F.coalesce(F.size(page_cards(F.col("html"))) > 0, F.lit(False))
    return found.where("page is not null").select("slug", "page", "fetched_at", has_cards.alias("has_cards"))


def first_gap(pages: DataFrame) -> DataFrame:
    """Per slug present in ``pages`` (slug, page, n_cards): ``k``, the first page that is
    missing or has no cards."""
    good = pages.where(F.col("n_cards") > 0).select("slug", "page").distinct()
    successors = good.select("slug", (F.col("page") + 1).alias("page")).join(good, ["slug", "page"], "left_anti")
    first = pages.select("slug").distinct().withColumn("page", F.lit(1)).join(good, ["slug", "page"], "left_anti")
    return successors.unionByName(first).groupBy("slug").agg(F.min("page").alias("k"))


def readable_pages(pages: DataFrame) -> DataFrame:
    """The pages a crawler reads: for each slug, pages 1 .. k-1 (with their columns)."""
    gaps = first_gap(pages)
    return lookup_join(pages, gaps, "slug", how="inner").where(F.col("page") < F.col("k")).drop("k")


def page_names(pages: DataFrame) -> DataFrame:
    """One row per card of the given pages: ``slug, page, card`` (0-based) and ``name``."""
    return pages.select("slug", "page", F.posexplode("cards").alias("card", "name"))


def frontier(slugs: DataFrame, pages: DataFrame, max_pages: int | None) -> DataFrame:
    """Replay the crawl for ``slugs``: one row per page requested (slug, page, found,
    n_cards). Page 1 is requested first; page n+1 only when page n has cards; no slug
    goes past ``max_pages``, unless that is None."""
    present = pages.select("slug", "page", "n_cards")
    gaps = first_gap(present)
    with_k = lookup_join(slugs.select("slug").distinct(), gaps, "slug")
    last = F.coalesce(F.col("k"), F.lit(1))
    if max_pages is not None:
        last = F.least(last, F.lit(max_pages))
    requests = with_k.select("slug", F.explode(F.sequence(F.lit(1), last)).alias("page"))
    answered = requests.join(present, ["slug", "page"], "left")
    return answered.select("slug", F.col("page").cast("int").alias("page"),
                           F.col("n_cards").isNotNull().alias("found"),
                           F.coalesce(F.col("n_cards"), F.lit(0)).cast("int").alias("n_cards"))


def retry_list(slugs: DataFrame, pages: DataFrame, max_pages: int | None, template: str) -> DataFrame:
    """URLs to fetch again to complete each slug's page run: pages the crawl requests that
    were never fetched ('not_fetched'), and requested pages whose current fetch is an
    error, empty or cut short (the fetch's problem)."""
    requests = frontier(slugs, pages, max_pages)
    problems = pages.select("slug", "page", "problem")
    judged = requests.join(problems, ["slug", "page"], "left")
    reason = F.when(~F.col("found"), F.lit("not_fetched")).otherwise(F.col("problem"))
    return (judged.select(page_url(template, F.col("slug"), F.col("page")).alias("url"), "slug", "page",
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
