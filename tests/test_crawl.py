"""Page runs of a crawled directory: first gap, readable pages, replayed frontier."""

from __future__ import annotations

from toponorm.operators import crawl
from toponorm.sources import tables

TEMPLATE = "https://dir.test/mg/{slug}/bairros/{page}/"


# Made-up directory pages for the test: gaps, empty and stale pages, refetches and a page cut short.
def page(n_cards, names=None, tail="</main></html>"):
    names = names or [f"N{i}" for i in range(n_cards)]
    cards = "".join(f'<div class="card-header"><strong>{n}</strong></div>' for n in names[:n_cards])
    return f"<html><main>{cards}{tail}"


def pages_frame(spark, rows):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    data = [(TEMPLATE.format(slug=s, page=p), t0 + dt.timedelta(minutes=m), st, h) for s, p, m, st, h in rows]
    return spark.createDataFrame(data, tables.PAGES_SCHEMA)


ROWS = [
    ("alpha", 1, 0, 200, page(2)), ("alpha", 2, 0, 200, page(1)), ("alpha", 3, 0, 200, page(0)),
    ("alpha", 4, 0, 200, page(3)),                                   # stale page after the empty one
    ("beta", 1, 0, 200, page(2)), ("beta", 3, 0, 200, page(2)),      # page 2 missing
    ("gamma", 1, 0, 404, page(0)),                                   # empty first page
    ("delta", 1, 0, 200, page(0)), ("delta", 1, 5, 200, page(1)),    # refetched: the later one counts
    ("delta", 2, 0, 200, page(1, tail="")),                          # cut short after its card
    ("other", 1, 0, 200, page(1)),
]


def test_first_gap_and_readable_pages(spark):
    raw = pages_frame(spark, ROWS)
    raw = raw.unionByName(spark.createDataFrame([("https://elsewhere.test/x", None, 200, page(1))], tables.PAGES_SCHEMA))
    pages = crawl.directory_pages(raw, TEMPLATE)
    gaps = {r.slug: r.k for r in crawl.first_gap(pages).collect()}
    assert gaps == {"alpha": 3, "beta": 2, "gamma": 1, "delta": 3, "other": 2}
    readable = sorted((r.slug, r.page, r.n_cards) for r in crawl.readable_pages(pages).collect())
    assert readable == [("alpha", 1, 2), ("alpha", 2, 1), ("beta", 1, 2), ("delta", 1, 1), ("delta", 2, 1),
                        ("other", 1, 1)]


def test_frontier_replays_requests(spark):
    pages = crawl.directory_pages(pages_frame(spark, ROWS), TEMPLATE)
    slugs = spark.createDataFrame([("alpha",), ("beta",), ("unknown",)], "slug string")
    got = sorted((r.slug, r.page, r.found, r.n_cards) for r in crawl.frontier(slugs, pages, 40).collect())
    assert got == [("alpha", 1, True, 2), ("alpha", 2, True, 1), ("alpha", 3, True, 0),
                   ("beta", 1, True, 2), ("beta", 2, False, 0), ("unknown", 1, False, 0)]
    capped = sorted((r.slug, r.page) for r in crawl.frontier(slugs, pages, 2).collect())
    assert capped == [("alpha", 1), ("alpha", 2), ("beta", 1), ("beta", 2), ("unknown", 1)]


def test_bad_pages(spark):
    raw = pages_frame(spark, [("a", 1, 0, 200, page(1)), ("a", 2, 0, 503, page(1)), ("a", 3, 0, 200, " \n "),
                              ("a", 4, 0, 200, page(1, tail="</main>")), ("a", 5, 0, 200, page(1) + "  \n")])
    got = sorted((r.url.split("/")[-2], r.reason) for r in crawl.bad_pages(raw).collect())
    assert got == [("2", "http_status"), ("3", "empty"), ("4", "truncated")]


def test_retry_list(spark):
    rows = ROWS + [("beta", 2, 9, 503, page(0))]
    pages = crawl.directory_pages(pages_frame(spark, rows), TEMPLATE)
    slugs = spark.createDataFrame([("alpha",), ("beta",), ("gamma",), ("delta",), ("unknown",)], "slug string")
    got = sorted((r.slug, r.page, r.reason) for r in crawl.retry_list(slugs, pages, 40, TEMPLATE).collect())
    # delta's page 2 is cut short but still has a card, so the crawl goes on to page 3.
    assert got == [("beta", 2, "http_status"), ("delta", 2, "truncated"), ("delta", 3, "not_fetched"),
                   ("gamma", 1, "http_status"), ("unknown", 1, "not_fetched")]


def test_ignores_page_numbers_that_are_none(spark):
    rows = [("alpha", number, 0, 200, page(1)) for number in ("1", "01", "0", "99999999999", "2")]
    pages = crawl.directory_pages(pages_frame(spark, rows), TEMPLATE)
    assert sorted((r.slug, r.page) for r in pages.collect()) == [("alpha", 1), ("alpha", 2)]
