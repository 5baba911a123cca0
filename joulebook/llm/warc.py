"""Write, list and scan WARC archives, recovering the valid records from corrupt files.

Tasks stream the files through Arrow's file systems, so no archive has to fit into memory.
"""

import gzip
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulebook.llm.batches import slice_batches
from joulebook.operators.staging import stage
from joulebook.sources import folders

MAX_ARCHIVE_BYTES = 2**30

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(.*?)\r\n\r\n", re.DOTALL)
_READ_BYTES = 2**13
_HEADER_BYTES = 2**18
_BUFFER_BYTES = 2**22


class Extent(NamedTuple):
    """A byte range of an archive and the SHA-256 of its raw bytes. ``fields`` is None if the range is corrupt."""

    offset: int
    length: int
    digest: bytes
    fields: dict[str, str] | None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    max_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row's ``url`` and ``html`` as a gzipped WARC record and return the file names in ``archive``.

    Each task rolls over to a new file once it has written ``max_bytes``. A file gets its final name only
    when complete, and a retried task reuses the same names. A null page is written as empty, a null
    URL becomes ``about:blank``, and rows are not deduplicated. The folder must be new.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    root = folders.create_new_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "html")
        )
        records = (
            _serialise_record(row["url"], row["html"], date, f"{partition_id}/{i}")
            for i, row in enumerate(rows)
        )
        for file_index, first_record in enumerate(records):
            name = f"pages-{partition_id:05d}-{file_index:05d}.warc.gz"
            with created(f"{root}/{name}") as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= max_bytes:
                        break
            yield pa.record_batch({"archive": [name]})

    input_df = pages.select(F.col("url").cast("string"), F.col("html").cast("binary"))
    return stage(input_df.mapInArrow(write_partition, "archive string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list non-empty WARC files, with their full ``path`` and their relative path as ``archive``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    root = folders.qualify_path(spark, folder)
    return reader.load(folders.escape_glob(root)).select(
        "path", F.expr(f"substr(path, {len(root) + 2}) AS archive")
    )


def scan_archive(file: BinaryIO, is_gzipped: bool) -> Iterator[Extent]:
    """Yield an extent for each record (plain or individually gzipped) and for each corrupt byte range."""
    offset, size = 0, file.seek(0, io.SEEK_END)
    while offset < size:
        if record := _parse_record_at(file, offset, is_gzipped):
            end, fields = record
        else:
            candidates = _find_occurrences(
                file, _GZIP_START if is_gzipped else _PLAIN_START, offset + 1, size
            )
            end = next(
                (
                    start
                    for start in candidates
                    if _parse_record_at(file, start, is_gzipped)
                ),
                size,
            )
            fields = None
        yield Extent(offset, end - offset, _hash_range(file, offset, end), fields)
        offset = end


def open_file(path: str) -> BinaryIO:
    """Open a file for buffered reading, given its Spark-style path."""
    file_system, location = _locate(path)
    return io.BufferedReader(file_system.open_input_file(location), _BUFFER_BYTES)


@contextmanager
def created(path: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and move it to ``path`` on success."""
    file_system, location = _locate(path)
    temp_path = f"{location}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, location)


def _locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )


def _serialise_record(
    url: str | None, html: bytes | None, date: str, row_id: str
) -> bytes:
    block = html or b""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {row_id} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in fields.items()),
            "\r\n",
        ]
    )
    return gzip.compress(
        header.encode() + block + _RECORD_END, compresslevel=1, mtime=0
    )


def _parse_record_at(
    file: BinaryIO, offset: int, is_gzipped: bool
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and header fields of the record at ``offset``, or None if no valid record starts there."""
    file.seek(offset)
    chunks = (
        _decompress_member(file)
        if is_gzipped
        else iter(lambda: file.read(_READ_BYTES), b"")
    )
    try:
        fields, length, n_read = _read_header(chunks)
        if is_gzipped:
            is_valid = n_read + sum(map(len, chunks)) >= length
        else:
            file.seek(offset + length - len(_RECORD_END))
            is_valid = file.read(len(_RECORD_END)) == _RECORD_END
    except (zlib.error, EOFError):
        return None
    return (file.tell(), fields) if is_valid else None


def _read_header(chunks: Iterable[bytes]) -> tuple[dict[str, str], int, int]:
    """Return the header fields keyed by lower-case name, the total record length and the number of bytes consumed."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if _RECORD_END in buffer or len(buffer) > _HEADER_BYTES:
            break
    if header := _HEADER_PATTERN.match(buffer):
        lines = (
            line.partition(":")
            for line in header[1].decode(errors="replace").split("\r\n")
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if re.fullmatch("[0-9]{1,12}", fields.get("content-length", "")):
            return (
                fields,
                header.end() + int(fields["content-length"]) + len(_RECORD_END),
                len(buffer),
            )
    raise EOFError("No complete WARC header")


def _decompress_member(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at the current position, then seek to the member's end."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise EOFError("The gzip member is cut off")
        yield decompressor.decompress(compressed)
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _find_occurrences(
    file: BinaryIO, marker: bytes, start: int, end: int
) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        positions = [
            match.start()
            for match in re.finditer(re.escape(marker), file.read(2 * _READ_BYTES))
        ]
        yield from (
            offset + position for position in positions if position < _READ_BYTES
        )


def _hash_range(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, _BUFFER_BYTES):
        digest.update(file.read(min(_BUFFER_BYTES, end - offset)))
    return digest.digest()
