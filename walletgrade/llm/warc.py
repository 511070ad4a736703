"""Write web pages to WARC 1.1 archives and parse records from possibly corrupt archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.functions.workers import map_rows, sanitize_utf8
from walletgrade.session import create_local_dataframe
from walletgrade.storage.files import (
    exists,
    resolve_arrow_filesystem,
    get_qualified_uri,
)

ARCHIVES_SCHEMA = "replica string, archive string, content binary"

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]++\r\n)++\r\n")
_LENGTH = re.compile(rb"(?i)\nContent-Length: *(\d{1,18})\r")
_TARGET = re.compile(rb"(?i)\nWARC-Target-URI: *([^\r]*)")
_DIGEST = re.compile(rb"(?i)\nWARC-Block-Digest: *(sha1|sha256):(\w+)")
_INFLATE_BYTES, _HASHED_BYTES = 8192, 1 << 20


class Record(NamedTuple):
    """A byte range of an archive. ``sound`` is true if it is one record that passes validation."""

    offset: int
    length: int
    sound: bool
    target_uri: str | None


class FileBytes:
    """A bytes-like file view (``len``, slicing, ``find``) that buffers one block at a time."""

    def __init__(self, file: NativeFile, block_bytes: int = 8 << 20) -> None:
        self._file = file
        self._size = file.size()
        self._block_bytes = block_bytes
        self._start, self._block = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, end, _ = byte_range.indices(self._size)
        self._hold(start, end)
        return self._block[start - self._start : end - self._start]

    def find(self, marker: bytes, start: int) -> int:
        """Return the first offset of ``marker`` at or after ``start``, or -1 if not found."""
        while start + len(marker) <= self._size:
            self._hold(start, start + len(marker))
            if (index := self._block.find(marker, start - self._start)) >= 0:
                return self._start + index
            start = self._start + len(self._block) - len(marker) + 1
        return -1

    def _hold(self, start: int, end: int) -> None:
        if start < self._start or end > self._start + len(self._block):
            length = min(max(end - start, self._block_bytes), self._size - start)
            self._start, self._block = start, self._file.read_at(length, start)
            if len(self._block) < length:
                raise OSError("the archive shrank while it was being read")


Content = bytes | FileBytes


def compute_digest(
    data: Content, start: int, end: int, algorithm: str = "sha256"
) -> bytes:
    """Hash a byte range, reading it in chunks to bound memory use."""
    hasher = hashlib.new(algorithm)
    for pos in range(start, end, _HASHED_BYTES):
        hasher.update(data[pos : min(pos + _HASHED_BYTES, end)])
    return hasher.digest()


def build_resource_record(name: str, uri: str, html: str, captured_at: str) -> bytes:
    """Build an uncompressed record for a page. Its ID depends only on ``name`` and the content."""
    block = html.encode()
    digest = hashlib.sha256(block).hexdigest()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {digest}')}>",
        f"WARC-Date: {captured_at}",
        "WARC-Target-URI: "
        + re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", uri),
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_plain_record(data: Content, offset: int) -> Record | None:
    start = data.find(_BLANK_LINE, offset) + len(_BLANK_LINE)
    header = start > offset and _HEADER.fullmatch(data[offset:start])
    length = header and _LENGTH.search(header[0])
    if (
        not length
        or data[(end := start + int(length[1])) : end + len(_BLANK_LINE)] != _BLANK_LINE
    ):
        return None
    is_valid = True
    if digest_match := _DIGEST.search(header[0]):
        digest = compute_digest(data, start, end, digest_match[1].decode().lower())
        encoded_digests = base64.b16encode(digest), base64.b32encode(digest).strip(b"=")
        is_valid = digest_match[2].upper() in encoded_digests
    target_match = _TARGET.search(header[0])
    uri = target_match[1].decode(errors="replace") if target_match else None
    return Record(offset, end + len(_BLANK_LINE) - offset, is_valid, uri)


def _parse_gzip_record(data: Content, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    pos = offset
    try:
        while not decompressor.eof and pos < len(data):
            chunks.append(decompressor.decompress(data[pos : pos + _INFLATE_BYTES]))
            pos = min(pos + _INFLATE_BYTES, len(data))
    except zlib.error:
        return None
    record = _parse_plain_record(b"".join(chunks), 0) if decompressor.eof else None
    return record and record._replace(
        offset=offset, length=pos - len(decompressor.unused_data) - offset
    )


def split_records(data: Content, compressed: bool) -> Iterator[Record]:
    """Yield ranges that cover every byte exactly once, with one range per unparseable gap."""
    parse, marker = (
        (_parse_gzip_record, _GZIP_START)
        if compressed
        else (_parse_plain_record, _PLAIN_START)
    )
    last_end = pos = 0
    while (pos := data.find(marker, pos)) >= 0:
        if (record := parse(data, pos)) is None:
            pos += 1
            continue
        if pos > last_end:
            yield Record(last_end, pos - last_end, False, None)
        yield record
        last_end = pos = pos + record.length
    if last_end < len(data):
        yield Record(last_end, len(data) - last_end, False, None)


def build_archives(
    pages: DataFrame, captured_at: str, archive_bytes: int = 32 << 20
) -> DataFrame:
    """Pack ``page_id``, ``url`` and ``html`` into archives of gzipped records, without a shuffle.

    An ``archive`` rolls over once its ``content`` reaches ``archive_bytes``. Every row becomes a
    record; a null URL is written as ``about:blank`` and null HTML as empty content. Reruns produce
    byte-identical output.
    """

    def pack_partitions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            content, archive_index = bytearray(), 0
            for _, page_id, url, html in partition_rows:
                if len(content) >= archive_bytes:
                    yield f"pages-{partition_id:06}-{archive_index:04}.warc.gz", content
                    content = bytearray()
                    archive_index = archive_index + 1
                record = build_resource_record(
                    page_id, url or "about:blank", html, captured_at
                )
                content += gzip.compress(record, mtime=0)
            yield f"pages-{partition_id:06}-{archive_index:04}.warc.gz", content

    columns = ("page_id", "url", "html")
    sorted_pages = pages.select(
        *(sanitize_utf8(c).alias(c) for c in columns)
    ).sortWithinPartitions(*columns)
    with_partition_id = sorted_pages.select(F.spark_partition_id(), *columns)
    return map_rows(
        with_partition_id,
        pack_partitions,
        "archive string, content binary",
        slice_rows=1,
    )


def write_archives(archives: DataFrame, output_dir: str) -> int:
    """Write each archive to a file and return the number of files written.

    Each file is written to a temporary path and renamed when complete, so task retries are safe.
    """
    uri = get_qualified_uri(archives.sparkSession, output_dir)

    def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = resolve_arrow_filesystem(uri)
        for name, content in rows:
            fs.create_dir(root)
            temp_path = f"{root}/{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path) as file:
                file.write(content)
            fs.move(temp_path, f"{root}/{name}")
            yield (name,)

    return map_rows(
        archives.select("archive", "content"), write_files, "archive string", 1
    ).count()


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read each replica's ``*.warc`` and ``*.warc.gz`` files, skipping missing directories.

    Each row includes the file's ``location``. ``content`` is read only if that column is used; a
    task then loads the whole file into memory, which Spark limits to 2 GB.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    columns = F.substring_index("path", "/", -1), "content", "path"
    replicas = (
        reader.load(directory).select(F.lit(name), *columns)
        for name, directory in replica_dirs.items()
        if exists(spark, directory)
    )
    return reduce(
        DataFrame.union,
        replicas,
        create_local_dataframe(spark, [], f"{ARCHIVES_SCHEMA}, location string"),
    )
