"""Page runs followed as pages arrive: the history equals a plain replay of all fetches, whatever the
order of arrival and however often the stream stops; the latest state equals the batch job."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from toponorm.operators import crawl
from toponorm.plans.common import DIRECTORY_URL_TEMPLATE
from toponorm.sources import tables
from toponorm.streaming.pages import run_changes, stream_page_runs

CARDS = '<html><div class="a card-header"><strong>Centro</strong></div></html>'


def replay(fetches: list[tuple]) -> list[tuple]:
    """Look at all fetches up to each time anew."""
    changes = []
    for now in sorted({time for time, _, _ in fetches}):
        latest = {page: cards for time, page, cards in sorted(fetches) if time <= now}
        end = next(n for n in range(1, len(latest) + 2) if not latest.get(n))
        if not changes or changes[-1][1:] != (end - 1, end in latest):
            changes.append((now, end - 1, end in latest))
    return changes


def random_fetches(rng: random.Random) -> list[tuple]:
    times_and_pages = {(rng.randrange(12), rng.randint(1, 5)) for _ in range(rng.randint(1, 25))}
    return [(time, page, rng.random() < 0.75) for time, page in times_and_pages]


def test_changes_equal_a_replay():
    rng = random.Random(5)
    for _ in range(500):
        fetches = random_fetches(rng)
        assert run_changes(fetches) == replay(fetches)


def test_late_pages_and_restarts(spark, scratch):
    rng, start = random.Random(8), datetime(2024, 3, 1)
    history = {f"city-{i}": random_fetches(rng) for i in range(12)}
    rows = [(DIRECTORY_URL_TEMPLATE.format(slug=slug, page=page), start + timedelta(hours=time), 200, CARDS if cards else None)
            for slug, fetches in history.items() for time, page, cards in fetches]
    rows += [rows[0], ("https://other.example.test/", start, 200, CARDS), (rows[0][0].replace("/bairros/", "/bairros/0"), start, 200, CARDS)]
    rng.shuffle(rows)
    folder = tables.table_path(scratch, "neighborhood_pages")
    output, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for part in range(3):
        arrived = spark.createDataFrame(rows[part::3], "url string, fetched_at timestamp, http_status int, html string")
        arrived.select(*(arrived[f.name].cast(f.dataType) for f in tables.PAGES_SCHEMA)).coalesce(1).write.mode("append").parquet(folder)
        result = stream_page_runs(spark, scratch, output, checkpoint)
    got = sorted(((r.changed_at - start) // timedelta(hours=1), r.slug, r.read_pages, r.closed) for r in result.collect())
    assert got == sorted((time, slug, read, closed) for slug, fetches in history.items() for time, read, closed in replay(fetches))


def test_latest_state_equals_the_batch_job(spark, sf0001, scratch):
    latest = {}
    for r in sorted(stream_page_runs(spark, sf0001, f"{scratch}/out", f"{scratch}/checkpoint").collect(), key=lambda r: r.changed_at):
        latest[r.slug] = r.read_pages
    gaps = crawl.first_gap(crawl.directory_pages(tables.read_pages(spark, sf0001), DIRECTORY_URL_TEMPLATE))
    assert latest == {r.slug: r.k - 1 for r in gaps.collect()} and latest
