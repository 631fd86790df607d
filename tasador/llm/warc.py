"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Tasks open the archives through PyArrow, so the folder must be on a filesystem that PyArrow supports and every
executor can access, such as a shared mount, HDFS or S3.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasador import storage
from tasador.llm.gzip_members import (
    GZIP_WBITS,
    CorruptArchiveError,
    iter_members_in_range,
)
from tasador.operators.joins import join_group_stats

RECORDS_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, date string, page_id long, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary"
)

# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES, _HEADER_BYTES = 2**23, 2**9


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialize_record(page: Mapping, date: str) -> bytes:
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    original_id = page["refers_to"]
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original_id is None:
        block += page["payload"]
    else:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original_id, digest)
        fields["WARC-Truncated"] = "length"
        fields["Refers-To-Page-ID"] = original_id
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to uniquely named archives and yield the file names."""
    filesystem, path = _resolve_filesystem(folder)
    members = (
        zlib.compress(_serialize_record(page, date), level, GZIP_WBITS)
        for batch in batches
        for page in batch.to_pylist()
    )
    member = next(members, None)
    while member:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=2**20
        ) as archive:
            bytes_written = 0
            while member and bytes_written <= file_bytes:
                bytes_written += archive.write(member)
                member = next(members, None)
        yield pa.record_batch({"name": [file_name]})


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    level: int = 4,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisit records without a payload. Ids are stored in the extension fields ``Page-ID`` and
    ``Refers-To-Page-ID``. Tasks write to a hidden staging directory, and only files from attempts that Spark accepted
    are moved into place, so task retries do not duplicate records.

    Null HTML becomes an empty payload, and large payloads are not truncated. A null URL becomes ``about:blank``, and
    unsafe characters are percent-encoded. Null ids sort last, and rows tied for the smallest id are all responses.
    Extra columns are ignored, and empty input gives a folder with no archives.
    """
    spark = pages.sparkSession
    folder = storage.qualify_path(pages.sparkSession, folder)
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists.")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    records_df = records_df.withColumns(
        {"size": F.length("payload"), "sha1": F.sha1("payload")}
    )
    by_digest = records_df.where(F.col("size") >= min_revisit_bytes).groupBy("sha1")
    originals_df = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("count")
    ).where("count > 1")
    records_df = join_group_stats(
        records_df, originals_df.drop("count"), ["sha1"]
    ).withColumn("refers_to", F.nullif("original", "page_id"))
    records_df = records_df.withColumn(
        "payload", F.when(F.col("refers_to").isNull(), F.col("payload"))
    )

    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(f"{path}/_attempts")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archives,
        folder=f"{folder}/_attempts",
        date=date,
        file_bytes=file_bytes,
        level=level,
    )
    for row in records_df.mapInArrow(write_partition, "name string").collect():
        filesystem.move(f"{path}/_attempts/{row.name}", f"{path}/{row.name}")
    filesystem.open_output_stream(f"{path}/_SUCCESS").close()


def _fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text and text.removeprefix("-").isdecimal() and -(2**63) <= int(text) < 2**63
        else None
    )


def _iter_record_blocks(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in a gzip member, buffering only an incomplete record."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            fields = _fields(buffer[:header_end])
            block_start = header_end + len(_BLANK_LINE)
            block_end = block_start + max(
                _parse_int64(fields.get("content-length")) or 0, 0
            )
            if len(buffer) < block_end + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, block_end):
                raise CorruptArchiveError(
                    f"Record {fields.get('warc-record-id')} does not have its stated length."
                )
            yield fields, bytes(buffer[block_start:block_end])
            del buffer[: block_end + len(_BLANK_LINE)]
    if buffer:
        raise CorruptArchiveError("A gzip member ends in the middle of a record.")


def _parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse the records in a gzip member. There is only one, unless the archive was compressed as a whole."""
    for fields, payload in _iter_record_blocks(chunks):
        http_header = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_header, _, payload = payload.partition(_BLANK_LINE)
        if fields.get("warc-type") == "revisit":
            payload = None
            size = _parse_int64(_fields(http_header).get("content-length"))
            digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        else:
            size = len(payload)
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "page_id": _parse_int64(fields.get("page-id")),
            "refers_to": _parse_int64(fields.get("refers-to-page-id")),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
        }


def _read_splits(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        records, buffered_bytes = [], 0
        with filesystem.open_input_file(path) as archive:
            members = iter_members_in_range(
                archive, split["start"], split["end"], b"WARC/1."
            )
            for offset, chunks in groupby(members, itemgetter(0)):
                for record in _parse_records(map(itemgetter(1), chunks)):
                    records.append({"file": split["path"], "offset": offset, **record})
                    buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 2**24, payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` as one row per record, with the columns of ``RECORDS_SCHEMA``.

    Files are split into byte ranges of ``split_bytes`` without an index; each task returns the records that start in
    its range. Size and digest (base32 SHA-1) are computed from the payload, or read from the headers for revisits,
    which have no payload. ``payloads=False`` omits the payload column. Missing fields are null, and a path with no
    archives gives an empty DataFrame. A corrupt archive or an incomplete :func:`write_warc` output fails the job.
    """
    if storage.exists(spark, f"{path}/_attempts") and not storage.exists(
        spark, f"{path}/_SUCCESS"
    ):
        raise CorruptArchiveError(
            f"The archives in {path} were not written to the end."
        )
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    splits_df = files_df.selectExpr(
        "path", "length", f"explode(sequence(0, length - 1, {split_bytes}L)) AS start"
    )
    splits_df = splits_df.selectExpr(
        "path", "start", f"least(start + {split_bytes}L, length) AS end"
    )
    num_splits, total_bytes = splits_df.selectExpr(
        "count(*)", "coalesce(sum(end - start), 0)"
    ).first()
    num_partitions = max(
        1,
        min(
            num_splits,
            max(total_bytes // 2**24, 2 * spark.sparkContext.defaultParallelism),
        ),
    )
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORDS_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    return splits_df.repartition(num_partitions).mapInArrow(
        partial(_read_splits, schema=to_arrow_schema(schema)), schema
    )
