"""One large JSON array, read by many tasks.

An array file has no line that surely ends a record: objects nest, and texts may hold any bracket.
Spark can still cut the file anywhere, at closing braces, and hand its blocks to different tasks.
What a block means depends on whether it starts inside a text and how deep in objects and
arrays. So a first pass sums each block up for both cases: does it hold an odd number of quotes, and how
far does it step in and out, inside and outside of texts. These few numbers, one row a block, are
chained from the start of the file, and a second pass, which then knows how each block starts, cuts out the records.
A record that lies across blocks is put together by its position.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toponorm.session import job_dir, ship_package
from toponorm.sources import store

_ESCAPED = re.compile(rb"\\.", re.DOTALL)
_QUOTE, _CLOSE = ord('"'), ord("}")
_STEP = np.zeros(256, np.int8)
_STEP[[ord("{"), ord("[")]], _STEP[[ord("}"), ord("]")]] = 1, -1

BLOCKS = "file string, block long, odd_quotes int, steps_outside long, steps_inside long"
PARTS = "file string, block long, number long, ends boolean, whole boolean, text string"
MIN_PARTITIONS = "spark.sql.files.minPartitionNum"


@contextlib.contextmanager
def _same_blocks(spark: SparkSession):
    """Within this, a file is always cut into the same blocks, even if executors come or go."""
    before = spark.conf.get(MIN_PARTITIONS, None)
    spark.conf.set(MIN_PARTITIONS, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(MIN_PARTITIONS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """The bytes of each block, a batch's share at a time. A piece stands behind a closing brace,
    apart from the first of its file."""
    last = None
    for batch in batches:
        files, blocks, pieces = (batch.column(name) for name in ("file", "block", "piece"))
        starts = blocks.to_numpy()
        names = files.dictionary_encode()
        changed = np.flatnonzero((np.diff(starts) != 0) | (np.diff(names.indices.to_numpy()) != 0)) + 1
        for low, high in zip([0, *changed.tolist()], [*changed.tolist(), len(starts)]):
            if low == high:
                continue
            key = files[low].as_py(), int(starts[low])
            data = b"}".join(pieces.slice(low, high - low).to_pylist())
            yield *key, data if key[1] == 0 and key != last else b"}" + data
            last = key


def _structure(data: bytes, inside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes without escapes, whether each stands in a text, and how far each steps in or out."""
    codes = np.frombuffer(_ESCAPED.sub(b"__", data), np.uint8)
    within = ((np.cumsum(codes == _QUOTE) + inside) & 1).astype(bool)
    return codes, within, _STEP[codes]


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, int], list[int]] = {}
    for file, block, data in _blocks(batches):
        sums = found.setdefault((file, block), [0, 0, 0])
        codes, within, steps = _structure(data, sums[0])
        sums[0] = (sums[0] + int((codes == _QUOTE).sum())) & 1
        sums[1] += int(steps[~within].sum(dtype=np.int64))
        sums[2] += int(steps[within].sum(dtype=np.int64))
    names = [field.split()[0] for field in BLOCKS.split(", ")]
    rows = [(*key, *sums) for key, sums in found.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
            pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=names)


def _starts(blocks: list) -> dict[tuple[str, int], tuple[int, int]]:
    """Whether each block starts in a text, and how deep. An array may go on in the next file, but a
    text may not. Raises if a text or the last array does not end."""
    found, file, first, inside, depth = {}, None, None, 0, 0
    for row in sorted(blocks, key=lambda row: (row.file, row.block)):
        if row.file != file:
            if inside:
                break
            file = row.file
            first = first if depth else file
        found[row.file, row.block] = inside, depth
        depth += row.steps_inside if inside else row.steps_outside
        inside ^= row.odd_quotes
    if inside or depth:
        raise ValueError(f"{file if inside else first} is cut off: its array does not end")
    return found


def _cut(starts: dict[tuple[str, int], tuple[int, int]]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rest, number, inside, depth, opened = None, b"", 0, 0, 0, True
        rows: list[tuple] = []

        def part(text: bytes, ends: bool) -> None:
            if opened:
                text = text.lstrip(b" \t\r\n,[" if key[1] == 0 and number == 0 else b" \t\r\n,")
                if not text.startswith(b"{"):
                    raise ValueError(f"{key[0]} is no array of objects: record {number} of the block at byte {key[1]}")
            # Line breaks stand only between values: a text has them escaped.
            rows.append((*key, number, ends, ends and opened, text.replace(b"\n", b" ").replace(b"\r", b" ").decode()))

        def sent() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * 6
            out = pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (
                pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()))], names=[field.split()[0] for field in PARTS.split(", ")])
            rows.clear()
            return out

        for file, block, data in _blocks(batches):
            if (file, block) != key:
                if key and depth > 1:
                    part(rest, False)
                key, rest, number = (file, block), b"", 0
                inside, depth = starts[key]
                opened = depth <= 1
            codes, within, steps = _structure(data, inside)
            depths = depth + np.cumsum(np.where(within, 0, steps), dtype=np.int64)
            low = 0
            for end in np.flatnonzero((codes == _CLOSE) & ~within & (depths == 1)).tolist():
                part(rest + data[low:end + 1], True)
                low, rest, number, opened = end + 1, b"", number + 1, True
            rest += data[low:]
            inside, depth = (int(within[-1]), int(depths[-1])) if len(data) else (inside, depth)
            yield sent()
        if key and depth > 1:
            part(rest, False)
            yield sent()
    return cut


def array_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a JSON array file as ``position`` (from 0) and ``record`` (JSON text).

    Several files follow each other in order of their paths; each may hold an array of its own, or some lines
    of an array that goes on in the next file. An array without records gives no rows. An array
    that is cut off, or holds anything but one array of objects, raises ``ValueError`` or fails the read.
    """
    ship_package(spark)
    pieces = (spark.read.option("lineSep", "}").text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.col("value").cast("binary").alias("piece")))
    folder = job_dir(spark, "work", f"json-array-{uuid.uuid4().hex}")
    with _same_blocks(spark):
        starts = _starts(pieces.mapInArrow(_sum_up, BLOCKS).collect())
        parts = spark.read.parquet(store.commit(pieces.mapInArrow(_cut(starts), PARTS), folder))
    ends = parts.groupBy("file", "block").agg(F.count_if("ends").alias("records"))
    before = F.sum("records").over(Window.orderBy("file", "block")) - F.col("records")
    placed = parts.join(ends.select("file", "block", before.alias("before")), ["file", "block"]).withColumn("position", F.col("before") + F.col("number"))
    across = placed.where("not whole").groupBy("position").agg(F.array_sort(F.collect_list(F.struct("file", "block", "text"))).alias("parts"))
    return placed.where("whole").select("position", F.col("text").alias("record")).unionByName(
        across.select("position", F.array_join(F.transform("parts", lambda part: part["text"]), "").alias("record")))


def import_array(spark: SparkSession, path: str, location: str) -> DataFrame:
    """Load a JSON array into the table at ``location``: ``position`` and a column for each field.

    Columns and types are found from all records. Nothing is cleaned or left out; a field that a record
    lacks is null, and an empty object is a row of nulls. The table is replaced once all is written, so a
    file that is refused leaves the earlier table as it is. A field named ``position`` is renamed ``position_``.
    """
    lines = f"{job_dir(spark, 'work', f'json-lines-{uuid.uuid4().hex}')}/lines"
    records = array_records(spark, path)
    records.select(F.concat(F.lit('{"position":'), "position", F.lit(',"record":'), "record", F.lit("}")).alias("value")).write.text(lines)
    read = spark.read.option("mode", "FAILFAST").json(lines) if spark.read.text(lines).limit(1).count() else None
    if read is None:
        return store.replace_snapshot(spark.createDataFrame([], "position long"), location)
    fields = read.schema["record"].dataType.names if "record" in read.columns else []
    named = [F.col(f"record.`{name}`").alias("position_" if name == "position" else name) for name in fields]
    return store.replace_snapshot(read.select("position", *named), location)
