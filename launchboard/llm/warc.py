"""Write pages to WARC 1.1 archives, deduplicated with revisit records, and read them back.

Each record is a separate gzip member, so an index can address it by offset. Every task attempt
writes to unique file names, and a manifest committed by Spark lists only the files from successful
attempts. Orphaned files left by a lost executor are therefore never read.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from launchboard.llm.batches import TARGET_BATCH_SIZE
from launchboard.llm.columns import named
from launchboard.operators.groups import join_skewed
from launchboard.storage.files import resolve_arrow_path
from launchboard.storage.scratch import materialize

TARGET_FILE_BYTES = 256 << 20
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

_MANIFEST_SCHEMA = "file string, records long, bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "stored_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 16 << 10


def write_warc_files(
    pages: DataFrame,
    output_dir: str,
    page_id_col: str = "page_id",
    url_col: str = "url",
    payload: str = "html",
    captured_at: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one record per row to a new directory, rolling over files at about ``file_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID becomes the ``response`` and the others become ``revisit`` records. Null IDs sort
    last, and ties are broken by URL and capture time. Duplicate rows produce identical records.

    Null payloads are written as empty, and strings are encoded as UTF-8. Null or empty URLs default
    to ``UNKNOWN_URL``, and characters not allowed in a header are percent-encoded. ``captured_at``
    names a timestamp column; if it is omitted or the value is null, ``UNKNOWN_TIME`` is used.
    """
    payload_bytes = F.coalesce(named(payload).cast("binary"), F.lit(b""))
    capture = F.struct(
        F.isnull(named(page_id_col)).alias("lacks_id"),
        named(page_id_col).cast("long").alias("page_id"),
        F.coalesce(F.nullif(named(url_col), F.lit("")), F.lit(UNKNOWN_URL)).alias(
            "url"
        ),
        F.coalesce(_format_warc_date(pages, captured_at), F.lit(UNKNOWN_TIME)).alias(
            "date"
        ),
    )
    hashed_pages = pages.select(
        capture.alias("capture"),
        payload_bytes.alias("payload"),
        F.unhex(F.sha2(payload_bytes, 256)).alias("sha256"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
        .hint("rebalance")
    )
    original = F.when(F.col("original") != F.col("capture"), F.col("original"))
    records = hashed_pages.join(
        materialize(originals, "repeated-payloads"), "sha256", "left"
    )
    file_system, root = resolve_arrow_path(pages.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_gzip_member(**row) for batch in batches for row in batch.to_pylist()
        )
        for first_member in members:
            entry = _write_file(
                file_system, root, chain([first_member], members), file_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    manifest = records.withColumn("original", original).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def read_warc_files(
    spark: SparkSession, input_dir: str, with_payloads: bool = False
) -> DataFrame:
    """Return one row per record, with the ``file``, ``offset`` and ``length`` of its gzip member.

    ``with_payloads`` adds the stored ``payload``, which is empty for revisit records. A truncated
    file or a payload digest mismatch raises an error.
    """
    file_system, root = resolve_arrow_path(spark, input_dir)
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            rows, buffered_bytes = [], 0
            for offset, length, record in _iter_gzip_members(file_system, root, entry):
                rows.append(
                    _parse_record(record)
                    | dict(file=entry["file"], offset=offset, length=length)
                )
                buffered_bytes += len(record)
                if (
                    buffered_bytes >= TARGET_BATCH_SIZE
                    or offset + length == entry["bytes"]
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    num_partitions = max(manifest.count(), 1)
    return manifest.repartitionByRange(num_partitions, "file").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` (full payload size) and ``refers_to`` (a revisit's original page ID)."""
    responses = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(
            F.max("stored_bytes").alias("payload_bytes"),
            F.max("page_id").alias("refers_to"),
        )
    )
    keyed_records = records.drop("payload_bytes", "refers_to").withColumn(
        "response_id", F.coalesce("refers_to_record", "record_id")
    )
    # Force a sort-merge join. Spark estimates the size of the records from the small manifest they
    # are read from, so it would otherwise broadcast the responses regardless of their actual size.
    return (
        join_skewed(keyed_records, responses.hint("merge"), ["response_id"], "left")
        .withColumn(
            "refers_to", F.when(F.col("record_type") == "revisit", F.col("refers_to"))
        )
        .drop("response_id")
    )


def _format_warc_date(pages: DataFrame, timestamp_col: str | None) -> Column:
    """Format a timestamp column as a WARC date, treating timezone-naive values as UTC."""
    if timestamp_col is None:
        return F.lit(None)
    timestamp = named(timestamp_col).cast("timestamp_ntz")
    if pages.select(named(timestamp_col)).dtypes[0][1] == "timestamp":
        since_epoch = F.make_dt_interval(secs=F.unix_seconds(named(timestamp_col)))
        timestamp = F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    truncated_timestamp = F.substring(
        timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    return F.concat(F.translate(truncated_timestamp, " ", "T"), F.lit("Z"))


def _make_record_id(capture: dict, sha256: bytes) -> str:
    name = f"{capture['page_id']} {capture['date']} {sha256.hex()} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_gzip_member(
    sha256: bytes, capture: dict, payload: bytes, original: dict | None
) -> bytes:
    """Build a gzipped WARC record: a revisit if ``original`` is set, otherwise a response."""
    http_header = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}"
    )
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture, sha256),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], punctuation),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not capture["lacks_id"]:
        fields["Page-ID"] = capture["page_id"]
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, sha256),
            "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
            "WARC-Refers-To-Date": original["date"],
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP)


def _write_file(
    file_system: fs.FileSystem, root: str, members: Iterator[bytes], file_bytes: int
) -> dict:
    """Write ``members`` to a new file until it reaches ``file_bytes``; return its manifest entry."""
    entry = {"file": f"{uuid.uuid4().hex}.warc.gz", "records": 0, "bytes": 0}
    with file_system.open_output_stream(
        f"{root}/{entry['file']}", None, TARGET_BATCH_SIZE
    ) as stream:
        for member in members:
            entry["records"] += 1
            entry["bytes"] += stream.write(member)
            if entry["bytes"] >= file_bytes:
                break
    return entry


def _iter_gzip_members(
    file_system: fs.FileSystem, root: str, entry: dict
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member in the entry's file."""
    with file_system.open_input_stream(
        f"{root}/{entry['file']}", None, TARGET_BATCH_SIZE
    ) as stream:
        offset, unused_data = 0, b""
        while offset < entry["bytes"]:
            decompressor, chunks, length = zlib.decompressobj(_GZIP), [], 0
            while not decompressor.eof:
                if not (data := unused_data or stream.read(_READ_BYTES)):
                    raise ValueError(
                        f"{entry['file']} is cut off in the record at {offset}."
                    )
                chunks.append(decompressor.decompress(data))
                unused_data = decompressor.unused_data
                length += len(data) - len(unused_data)
            yield offset, length, b"".join(chunks)
            offset += length


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and _sha1_base32(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "stored_bytes": len(payload),
        "payload": payload,
    }
