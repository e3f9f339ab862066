"""The neighborhood crawl followed while its pages arrive.

A crawler reads a city's pages from 1 to the first that is missing or has no cards. As pages
arrive, and are fetched again with other contents, that run grows, closes and opens again.
``stream_page_runs`` keeps the history of these changes by the time of the fetches, not of their
arrival: a page that arrives late corrects the history.

The stream's state holds, for each city, the time, number and outcome of its fetches (no page
bodies), some 20 bytes each. A micro-batch works out the history of the cities that it has pages of
and commits it under its batch number; a city's newest history counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from toponorm.operators import crawl
from toponorm.plans.common import DIRECTORY_URL_TEMPLATE
from toponorm.session import data_job_dir
from toponorm.sources import store
from toponorm.streaming.arrivals import run_available, table_stream

RUNS = "slug string, micros long, read_pages int, closed boolean"
FETCHES = "micros array<long>, pages array<int>, carded array<boolean>"
HISTORY_SCHEMA = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("read_pages", T.IntegerType()),
    T.StructField("closed", T.BooleanType()),
    T.StructField("batch", T.LongType()),
])


def run_changes(fetches: Iterable[tuple[int, int, bool]]) -> list[tuple[int, int, bool]]:
    """When a city's run of pages changed: (time, pages to read, whether a page without cards ends them).

    ``fetches`` are (time, page, has cards) in any order. Those of one time count together; if they
    disagree about a page, it has cards. The first time always counts as a change."""
    carded: dict[int, bool] = {}
    changes: list[tuple[int, int, bool]] = []
    end = 1
    for time, together in groupby(sorted(fetches), key=itemgetter(0)):
        for _, page, has_cards in together:
            carded[page] = has_cards
            if not has_cards:
                end = min(end, page)
        while carded.get(end):
            end += 1
        now = (end - 1, end in carded)
        if not changes or changes[-1][1:] != now:
            changes.append((time, *now))
    return changes


def _follow(key: tuple[str], arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    fetches = set(zip(*state.get)) if state.exists else set()
    for rows in arrived:
        fetches.update(zip(rows["micros"].tolist(), rows["page"].tolist(), rows["has_cards"].tolist()))
    state.update(tuple(list(values) for values in zip(*sorted(fetches))))
    changes = run_changes(fetches)
    yield pd.DataFrame([(key[0], *change) for change in changes], columns=["slug", "micros", "read_pages", "closed"])


def stream_page_runs(spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None,
                     template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """The history of each city's run of directory pages: ``slug, changed_at, read_pages, closed``.

    ``read_pages`` is how many pages a crawler could read from then on; ``closed`` tells whether a
    page without cards ends them, or the next one was just not fetched yet. A page counts with its
    latest fetch. Fetching it again with the same outcome adds nothing. Other URLs and fetches without
    a time are left out. A restart goes on after the last committed micro-batch."""
    output = output or data_job_dir(spark, data_dir, "streams", "page_runs", "output")
    checkpoint = checkpoint or data_job_dir(spark, data_dir, "streams", "page_runs", "checkpoint")
    fetches = crawl.page_fetches(table_stream(spark, data_dir, "neighborhood_pages"), template)
    runs = (fetches.select("slug", "page", F.unix_micros("fetched_at").alias("micros"), "has_cards").groupBy("slug")
            .applyInPandasWithState(_follow, RUNS, FETCHES, "update", GroupStateTimeout.NoTimeout))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        history = batch.select("slug", F.timestamp_micros("micros").alias("changed_at"), "read_pages", "closed",
                               F.lit(batch_id).cast("long").alias("batch"))
        store.commit_once(history, output, f"{batch_id:012d}")

    run_available(runs.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    history = store.read_appended(spark, output, HISTORY_SCHEMA)
    newest = history.groupBy("slug").agg(F.max("batch").alias("batch"))
    return history.join(newest, ["slug", "batch"]).select("slug", "changed_at", "read_pages", "closed")
