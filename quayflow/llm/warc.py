"""Record-level reader for WARC web archives (ISO 28500) that tolerates corrupt data.

Records may be uncompressed or stored as individual gzip members. Each archive is one row and is
processed by a single task, so the format's conventional limit of 1 GB per file bounds the task size.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_HEADER_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 14

_RECORD_START = re.compile(rb"WARC/\d\.\d+\r\n|\x1f\x8b\x08")
_HEADER = re.compile(rb"WARC/\d\.\d+\r\n(?:[^\r\n]+\r\n)+\r\n")
_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE)
_RECORD_ID = re.compile(rb"\nWARC-Record-ID:[ \t]*(\S+)", re.IGNORECASE)
_RECORD_END = b"\r\n\r\n"

_HASHED_RECORD_SCHEMA = "replica string, archive string, offset long, length long, record_id string, sha256 string"


def read_archives(
    spark: SparkSession, replicas: Mapping[str, str], pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Read the files under each replica's directory as `replica`, `archive` and `content` columns.

    An archive is identified by its file name, which is unique by WARC convention.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    file_name = F.col("_metadata.file_name")
    dfs = (
        reader.load(path).select(F.lit(replica), file_name, "content")
        for replica, path in replicas.items()
    )
    return reduce(DataFrame.union, dfs).toDF("replica", "archive", "content")


def hash_records(archives: DataFrame) -> DataFrame:
    """Return `replica`, `archive`, `offset`, `length`, `record_id` and `sha256` for each record's stored bytes.

    Every byte belongs to exactly one row: malformed data forms a row that extends to the next readable
    header. Null or empty content yields one row of length 0, and null names become empty strings.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, raw_content in zip(*batch.columns, strict=True):
                content = memoryview(raw_content.as_buffer() or b"").cast("B")
                starts, ends, record_ids = zip(*iter_record_spans(content), strict=True)
                records = [
                    content[start:end] for start, end in zip(starts, ends, strict=True)
                ]
                yield pa.record_batch(
                    {
                        "replica": pa.repeat(replica, len(records)),
                        "archive": pa.repeat(archive, len(records)),
                        "offset": starts,
                        "length": [len(record) for record in records],
                        "record_id": pa.array(record_ids, pa.string()),
                        "sha256": [
                            hashlib.sha256(record).hexdigest() for record in records
                        ],
                    }
                )

    df = archives.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("replica", "archive")),
        "content",
    )
    return df.mapInArrow(hash_batches, _HASHED_RECORD_SCHEMA)


def iter_record_spans(content: memoryview) -> Iterator[tuple[int, int, str | None]]:
    """Yield the start, end and record ID (None if unreadable) of each record or corrupt span in an archive."""
    start = 0
    while True:
        end, header = _parse_record(content, start)
        if end is None:
            candidate_starts = (
                match.start() for match in _RECORD_START.finditer(content, start + 1)
            )
            end = next(
                (
                    offset
                    for offset in candidate_starts
                    if _parse_record(content, offset)[1]
                ),
                len(content),
            )
        id_match = _RECORD_ID.search(header or content[start:end], 0, _MAX_HEADER_BYTES)
        yield start, end, id_match and str(id_match[1], "utf-8", "replace")
        if end == len(content):
            return
        start = end


def _parse_record(content: memoryview, start: int) -> tuple[int | None, bytes]:
    """Return the end offset (None if corrupt) and header (empty if unreadable) of the record at `start`."""
    return (
        _parse_gzip_member
        if content[start : start + 2] == b"\x1f\x8b"
        else _parse_uncompressed_record
    )(content, start)


def _parse_uncompressed_record(
    content: memoryview, start: int
) -> tuple[int | None, bytes]:
    header = _HEADER.match(content, start, start + _MAX_HEADER_BYTES)
    if not header or not (length := _LENGTH.search(header[0])):
        return None, b""
    end = header.end() + int(length[1]) + len(_RECORD_END)
    return (
        end if content[end - len(_RECORD_END) : end] == _RECORD_END else None
    ), header[0]


def _parse_gzip_member(content: memoryview, start: int) -> tuple[int | None, bytes]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    header = b""
    for offset in range(start, len(content), _INFLATE_BYTES):
        chunk = content[offset : offset + _INFLATE_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            break
        header = header or decompressed[:_MAX_HEADER_BYTES]
        if decompressor.eof:
            return offset + len(chunk) - len(decompressor.unused_data), header
    return None, header
