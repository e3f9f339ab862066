"""Web archives in the WARC format: writing pages to them and reading them back.

A payload that was archived before is not stored again: a revisit record refers to the first one.
A long record is cut into segments. Its first segment keeps the record's type; continuation
records name the first one as their origin and are numbered, and the last one tells the total
length. Readers find them anywhere: segments are grouped by origin, put in order, and checked
against the total. HTTP bodies in chunks are joined.

Spark reads and writes the files themselves, so they can lie wherever Spark reaches. Files are
compressed as a whole, which keeps each in one task, in order: a record whose payload holds a
record's first line is then put together again by its declared length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponorm.operators.joins import lookup_join

SEGMENT_BYTES = 1 << 13
CHUNK_BYTES = 1 << 12
LEAST_REVISITED = 100

VERSION = b"WARC/1."
BLANK = b"\r\n\r\n"

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, origin string, "
           "segment int, total long, whole boolean, block binary")
PAYLOADS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
            "declared_bytes long, payload binary, complete boolean")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A body in chunks, each led by its length in hexadecimal, and an empty last one."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[at:at + size] for at in range(0, len(payload), size))]
    return b"".join((*parts, b"0", BLANK))


def unchunked(body: bytes) -> tuple[bytes, bool]:
    """The payload of a body in chunks, and whether its framing is right to the end. Extensions after a
    chunk's length and trailing fields are passed over."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not size or size.strip(b"0123456789abcdefABCDEF"):
            return b"".join(parts), False
        at, length = end + 2, int(size, 16)
        if length == 0:
            return b"".join(parts), body.endswith(b"\r\n", at)
        parts.append(body[at:at + length])
        at += length + 2
        if body[at - 2:at] != b"\r\n":
            return b"".join(parts), False


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with white space goes on with the last."""
    found, name = {}, None
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            found[name] = f"{found[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def _record(block: bytes, **fields) -> bytes:
    lines = [b"1"] + [f"{name.replace('_', '-')}: {value}".encode() for name, value in fields.items() if value is not None]
    return VERSION + b"\r\n".join((*lines, b"Content-Length: %d" % len(block))) + BLANK + block


def _segments(segment_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for page in batch.to_pylist():
                payload, own = page["payload"] or b"", page["record_id"]
                common = {"WARC_Target_URI": page["uri"], "WARC_Payload_Digest": "sha256:" + page["digest"], "WARC_Date": page["date"]}
                if page["refers_to"] is not None:
                    head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % page["n_bytes"]
                    records.append(_record(head, WARC_Type="revisit", WARC_Record_ID=own, WARC_Refers_To=page["refers_to"],
                                           WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                           Content_Type="application/http;msgtype=response", **common))
                    continue
                block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
                records.append(_record(parts[0], WARC_Type="response", WARC_Record_ID=own, Content_Type="application/http;msgtype=response",
                                       WARC_Segment_Number=1 if len(parts) > 1 else None, **common))
                for number, part in enumerate(parts[1:], 2):
                    records.append(_record(part, WARC_Type="continuation", WARC_Record_ID=f"{own[:-1]}:{number}>", WARC_Date=page["date"],
                                           WARC_Segment_Origin_ID=own, WARC_Segment_Number=number,
                                           WARC_Segment_Total_Length=len(block) if number == len(parts) else None))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])
    return write


def write_archives(pages: DataFrame, path: str, date: str, segment_bytes: int = SEGMENT_BYTES,
                   least_revisited: int = LEAST_REVISITED) -> None:
    """Write a record for each page to new archive files in the folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``date`` (as 2026-01-31T00:00:00Z) is when they were
    fetched. Of pages with equal payloads of at least ``least_revisited`` bytes, the one with the least
    ``page_id`` is stored and the others refer to it. Records are named ``<urn:page:ID:DIGEST>``.

    A null html is an empty payload. Rows with the least id of their payload are all stored, so a repeated
    row is stored again. A null id is written as ``-`` and never referred to. Line breaks in an url become
    spaces. An empty table gives archives without records. Other columns may have any name.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.regexp_replace("url", "[\r\n]+", " ").alias("uri"), html.alias("payload"), F.sha2(html, 256).alias("digest"),
                          F.octet_length(html).alias("n_bytes")).withColumn("shared", F.when(F.col("n_bytes") >= least_revisited, F.col("digest")))
    first = (hashed.where("shared is not null").groupBy("shared").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("times"))
             .where("times > 1 and first_id is not null").select("shared", "first_id"))

    def name(page: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("-")), F.lit(":"), F.substring("digest", 1, 32), F.lit(">"))

    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = lookup_join(hashed, first, "shared").select(
        name("page_id").alias("record_id"), "uri", "digest", "n_bytes", F.lit(date).alias("date"),
        F.when(again, name("first_id")).alias("refers_to"), F.when(~again, F.col("payload")).alias("payload"))
    # A record ends with a blank line, which the text writer adds.
    (records.mapInArrow(_segments(segment_bytes), "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", BLANK.decode()).option("compression", "gzip").mode("append").text(path))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces that lie between record starts. A piece shorter than its record goes on
    with the next piece: the payload itself held what looks like a record's start."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    held, source = b"", None

    def record(piece: bytes) -> tuple[dict | None, bool]:
        """The record, if the piece holds all of it; and whether it needs more."""
        head, blank, block = piece.partition(BLANK)
        fields = _fields(head)
        length = fields.get("content-length", "")
        if not blank or not length.isdigit():
            return None, not blank
        size = int(length)
        digest = fields.get("warc-payload-digest", "")
        segment = fields.get("warc-segment-number", "")
        total = fields.get("warc-segment-total-length", "")
        own = fields.get("warc-record-id")
        return dict(record_id=own, record_type=fields.get("warc-type"), target_uri=fields.get("warc-target-uri"),
                    refers_to=fields.get("warc-refers-to"), payload_digest=digest or None,
                    origin=fields.get("warc-segment-origin-id", own) if segment else None, segment=int(segment) if segment.isdigit() else None,
                    total=int(total) if total.isdigit() else None, whole=len(block) >= size, block=block[:size]), len(block) < size

    for batch in batches:
        out = []
        for piece, file in zip(batch.column("piece").to_pylist(), batch.column("file").to_pylist()):
            if file != source:
                if held and (found := record(held)[0]):
                    out.append(found)
                held, source = b"", file
            if held:
                piece = held + BLANK + VERSION + piece
            found, short = record(piece)
            held = piece if short else b""
            if found and not short:
                out.append(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[name] for row in out], kind) for name, kind in zip(names, (
                pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()))],
            names=names)
    if held and (found := record(held)[0]):
        yield pa.RecordBatch.from_pylist([found], pa.schema(list(zip(names, (
            pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.bool_(), pa.binary())))))


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the segments of each record and take the HTTP head and framing off."""
    for batch in batches:
        declared, payloads, complete = [], [], []
        for parts, whole in zip(batch.column("blocks").to_pylist(), batch.column("whole").to_pylist()):
            block, length = b"".join(parts), None
            if block.startswith(b"HTTP/"):
                head, _, block = block.partition(BLANK)
                fields = _fields(head)
                if fields.get("transfer-encoding", "").lower() == "chunked":
                    block, right = unchunked(block)
                    whole = whole and right
                length = fields.get("content-length", "")
                length = int(length) if length.isdigit() else None
            declared.append(length)
            payloads.append(block)
            complete.append(whole)
        kept = [batch.column(name) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(declared, pa.int64()), pa.array(payloads, pa.binary()), pa.array(complete, pa.bool_())],
                                         names=[field.split()[0] for field in PAYLOADS.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the gzip-compressed archives in ``path``.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload_digest`` (as declared),
    ``declared_bytes`` (the HTTP head's content length), ``payload`` (the block without its HTTP head and
    framing) and ``complete``: false if a length, the numbering of segments or the framing is not as declared.

    Segments of one record may lie in any files. A record that stands several times is returned as often.
    Continuations without their first segment give no row. Archives without records give no rows.
    """
    pieces = (spark.read.option("lineSep", (BLANK + VERSION).decode()).text(path)
              .select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file")))
    records = pieces.mapInArrow(_parsed, RECORDS)
    head = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    single = records.where("segment is null").select(*head, F.array("block").alias("blocks"), "whole")
    # Copies of a record have equal segments, which count once; the first ones tell the number of copies.
    part = F.struct("segment", "block")
    joined = records.where("segment is not null").groupBy("origin").agg(
        F.array_sort(F.collect_set(part)).alias("parts"), F.max("total").alias("total"), F.min("whole").alias("whole"),
        F.first(F.when(F.col("segment") == 1, F.struct(*head)), ignorenulls=True).alias("head"),
        F.count_if(F.col("segment") == 1).cast("int").alias("copies")).where("copies > 0")
    blocks = F.transform("parts", lambda part: part["block"])
    length = F.aggregate(blocks, F.lit(0).cast("long"), lambda total, block: total + F.octet_length(block))
    in_order = F.transform("parts", lambda part: part["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    whole = F.col("whole") & in_order & F.coalesce(length == F.col("total"), F.lit(False))
    reassembled = joined.select("head", blocks.alias("blocks"), whole.alias("whole"), F.explode(F.sequence(F.lit(1), "copies"))).select(
        "head.*", "blocks", "whole")
    return single.unionByName(reassembled).mapInArrow(_payloads, PAYLOADS)
