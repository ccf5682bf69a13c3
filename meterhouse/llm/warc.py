"""Read and write web archives (WARC 1.1) as a table of chunks.

The table has one row per ``record_id`` and ``chunk_no``, holding the record's header fields and up
to ``chunk_bytes`` of its payload in ``data``. Reads and writes are streamed, so a task never needs
to hold a whole record in memory, regardless of its size.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    format_string,
    greatest,
    length,
    lit,
    md5,
    nullif,
    nvl2,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm.arrays import BatchIterator, bounded
from meterhouse.llm.columns import evaluate_once, utf8
from meterhouse.operators.joins import join_lookup
from meterhouse.sources.files import Location
from meterhouse.sources.scratch import materialize

CHUNK_BYTES = 64 << 10
MIN_REVISIT_BYTES = 1000
# Archives roll over at the first record boundary past this size. Each is read by a single task.
ARCHIVE_BYTES = 128 << 20

# Maps column names to WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "source_id": "WARC-Source-ID",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WRITE_COLUMNS = [
    *HEADERS,
    "http_head",
    "payload_bytes",
    "payload_digest",
    "chunk_no",
    "data",
]
_READ_SCHEMA = ", ".join(f"{column} string" for column in HEADERS) + (
    ", http_head binary, payload_bytes long, payload_digest string, chunk_no long, data binary"
    ", is_last boolean, running_bytes long, running_digest string, archive string, error string"
)
_BATCH_BYTES = 4 << 20
_MAX_HEAD_BYTES = 1 << 20
_GZIP_LEVEL, _GZIP_FORMAT = 3, 31
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_BASE32_SHA1 = re.compile("[a-z2-7]{32}")


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a WARC record for each (page_id, url, html) row, with the UTF-8 html as ``payload``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the rest become revisit records. Null html becomes an empty
    payload, a null url becomes ``about:blank``, and null ids sort first. Duplicate rows produce
    duplicate records. Other columns are ignored.
    """
    record_hash = md5(to_json(struct("page_id", "url", "content")))
    record_uuid = regexp_replace(
        record_hash, "(.{8})(.{4})(.{4})(.{4})(.+)", "$1-$2-$3-$4-$5"
    )
    pages = (
        pages.select("page_id", "url", utf8("html").alias("payload"))
        .withColumn("content", evaluate_once(unhex(sha2("payload", 256))))
        .withColumn("record_id", format_string("<urn:uuid:%s>", record_uuid))
    )
    responses = materialize(
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id")).alias("latest"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .select("content", col("latest.record_id").alias("response"))
    )
    refers_to = nullif("response", "record_id")
    head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    return join_lookup(pages, responses, "content", "left", spread_by="page_id").select(
        nvl2(refers_to, lit("revisit"), lit("response")).alias("record_type"),
        "record_id",
        lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        coalesce("url", lit("about:blank")).alias("url"),
        refers_to.alias("refers_to"),
        col("page_id").cast("string").alias("source_id"),
        lit("application/http; msgtype=response").alias("content_type"),
        format_string(head_template, length("payload"))
        .cast("binary")
        .alias("http_head"),
        sha1("payload").alias("payload_digest"),
        nvl2(refers_to, lit(b""), col("payload")).alias("payload"),
    )


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each ``payload`` into numbered chunk rows. An empty payload gives one empty chunk."""
    size = length("payload").cast("long")
    last_chunk_no = floor(greatest(size - 1, lit(0)) / chunk_bytes)
    data = substring(
        "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    return chunks.withColumns({"payload_bytes": size, "data": data}).drop("payload")


def write_archives(
    chunks: DataFrame,
    folder: str,
    *,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write chunks to a new folder, each record as its own gzip member, and return the manifest.

    Set ``in_order`` to skip a shuffle when each record's chunks are already contiguous and sorted,
    as returned by ``to_chunks`` and ``read_chunks``. Otherwise, records are also deduplicated. The
    manifest is committed by Spark and lists only archives from successful tasks, so orphaned files
    from a lost executor are never read. Empty input gives an empty manifest.
    """
    spark = chunks.sparkSession
    target = Location(spark, folder)
    target.make_folder()
    root_uri = target.uri()
    chunks = chunks.select(*_WRITE_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").dropDuplicates(
            ["record_id", "chunk_no"]
        )
        chunks = chunks.sortWithinPartitions("record_id", "chunk_no")

    def write_partition(batches: BatchIterator) -> BatchIterator:
        rows = chain.from_iterable(
            b.to_pylist() for b in bounded(batches, "data", _BATCH_BYTES)
        )
        for first_chunk in rows:
            name = f"{uuid.uuid4().hex}.warc.gz"
            fs, path = _resolve_filesystem(f"{root_uri}/{name}")
            with fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as sink:
                _write_record(sink, first_chunk, rows)
                n_records = 1
                while sink.tell() < archive_bytes and (next_chunk := next(rows, None)):
                    _write_record(sink, next_chunk, rows)
                    n_records += 1
            yield pa.record_batch({"name": [name], "n_records": [n_records]})

    chunks.mapInArrow(write_partition, "name string, n_records long").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``n_records`` of each archive written by ``write_archives``."""
    manifest = spark.read.schema("name string, n_records long").parquet(
        f"{folder}/manifest"
    )
    path = concat(lit(f"{Location(spark, folder).uri()}/"), "name")
    return manifest.select(path.alias("path"), "n_records")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` paths in a folder that has no manifest."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in the ``path`` column into a table of chunks.

    ``running_bytes`` and ``running_digest`` (SHA-1) cover the payload up to and including each
    chunk; ``payload_digest`` is the value declared in the header. Each corrupt section produces one
    row with only ``archive`` and ``error`` set. Reading resumes at the next record, unless the
    archive is truncated or fails to decompress.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: BatchIterator) -> BatchIterator:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_archive(path, chunk_bytes):
                rows.append(row)
                buffered_bytes += (
                    1024 + len(row.get("data", b"")) + len(row.get("http_head", b""))
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        archives.select("path")
        .repartition(max(archives.count(), 1))
        .mapInArrow(read_partition, schema)
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the computed size and digest of its full payload.

    Revisit records take these values and ``refers_to_source`` from the referenced response.
    ``intact`` indicates whether the computed digest matches the one in the record's header.
    """
    stats = struct("running_bytes", "running_digest", "source_id")
    last_chunks = chunks.where("is_last").select(
        *HEADERS, "payload_digest", stats.alias("own")
    )
    records = materialize(last_chunks)
    responses = records.groupBy("record_id").agg(F.max("own")).toDF("refers_to", "its")
    referenced = materialize(
        responses.join(records.select("refers_to").distinct(), "refers_to")
    )
    revisits = records.where("refers_to IS NOT NULL")
    resolved = join_lookup(
        revisits, referenced, "refers_to", "left", spread_by="record_id"
    )
    payload_stats = when(col("record_type") == "revisit", col("its")).otherwise(
        col("own")
    )
    return resolved.unionByName(records.where("refers_to IS NULL"), True).select(
        *HEADERS,
        col("its.source_id").alias("refers_to_source"),
        payload_stats["running_bytes"].alias("payload_bytes"),
        payload_stats["running_digest"].alias("payload_digest"),
        (payload_stats["running_digest"] == col("payload_digest")).alias("intact"),
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping ``s3a`` to Arrow's ``s3``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe=':/@')}"
    )


def _write_record(sink: BinaryIO, first_chunk: dict, rows: Iterator[dict]) -> None:
    """Write the record starting at ``first_chunk``, consuming its other chunks from ``rows``."""
    http_head = first_chunk["http_head"] or b""
    fields = {
        name: first_chunk[column]
        for column, name in HEADERS.items()
        if first_chunk[column] is not None
    }
    if digest := first_chunk["payload_digest"]:
        fields["WARC-Payload-Digest"] = (
            f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"
        )
    if first_chunk["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields["Content-Length"] = str(len(http_head) + first_chunk["payload_bytes"])
    lines = "".join(
        f"{name}: {value.translate(_LINE_BREAK_ESCAPES)}\r\n"
        for name, value in fields.items()
    )

    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    sink.write(compressor.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + http_head))
    remaining_bytes = first_chunk["payload_bytes"]
    for chunk_no, chunk in enumerate(chain([first_chunk], rows)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        sink.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        if remaining_bytes == 0:
            sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise ValueError(
        f"the chunks of record {first_chunk['record_id']} do not add up to its payload"
    )


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as source:
        is_compressed = source.peek(2).startswith(b"\x1f\x8b")
        stream = gzip.GzipFile(fileobj=source) if is_compressed else source
        try:
            yield from _read_records(stream, chunk_bytes, uri)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"archive": uri, "error": str(error)}


def _read_records(stream: BinaryIO, chunk_bytes: int, archive: str) -> Iterator[dict]:
    """Yield the chunks of every record, skipping lines that are not part of a valid record."""
    is_skipping = False
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line.startswith(b"WARC/"):
            fields = _parse_fields(_read_header_lines(stream, _MAX_HEAD_BYTES))
            if is_skipping := not _CONTENT_LENGTH_PATTERN.fullmatch(
                fields.get("content-length", "")
            ):
                yield {"archive": archive, "error": "a record has no length"}
            else:
                yield from _read_record(stream, fields, chunk_bytes, archive)
        elif line.strip() and not is_skipping:
            is_skipping = True
            yield {
                "archive": archive,
                "error": "a record does not begin with its version",
            }


def _read_record(
    stream: BinaryIO, fields: dict[str, str], chunk_bytes: int, archive: str
) -> Iterator[dict]:
    record = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    size = int(fields["content-length"])
    http_head = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_head = b"".join(_read_header_lines(stream, min(size, _MAX_HEAD_BYTES)))
    size -= len(http_head)
    declared_digest = _sha1_hex(fields.get("warc-payload-digest", ""))
    record.update(
        http_head=http_head,
        payload_bytes=size,
        payload_digest=declared_digest,
        archive=archive,
    )

    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError("the archive ends inside a record")
        digest.update(data)
        bytes_read += read_size
        progress = {"running_bytes": bytes_read, "running_digest": digest.hexdigest()}
        yield {
            **record,
            **progress,
            "chunk_no": chunk_no,
            "data": data,
            "is_last": bytes_read == size,
        }
        if bytes_read == size:
            return


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the first blank line, reading at most ``limit`` bytes."""
    while limit > 0 and (line := stream.readline(limit)):
        limit -= len(line)
        yield line
        if line in (b"\r\n", b"\n"):
            return


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    unfolded = b"".join(lines).replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    pairs = (
        line.partition(":") for line in unfolded.decode(errors="replace").split("\n")
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _sha1_hex(labelled_digest: str) -> str | None:
    """Convert a ``sha1:`` digest to hex. Archives encode it in base32 or, rarely, in hex."""
    algorithm, _, digest = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(digest.upper()).hex()
        if _BASE32_SHA1.fullmatch(digest)
        else digest
    )
