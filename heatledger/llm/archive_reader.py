"""Read WARC records from ZIP-packaged web archives (WACZ) without extracting them.

Reading has two steps. :func:`read_index_entries` parses the ZIP directories and CDXJ indexes into one row per
record. :func:`read_records` repartitions those rows by byte range and fetches only their bytes. This lets many
tasks read one large archive in parallel, and filtering between the steps (e.g. by URL) avoids unnecessary I/O.

Tasks open the archives through PyArrow, which supports mounted file systems, HDFS and common object stores.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from heatledger.llm.zip_members import (
    GZIP_WINDOW,
    STORED,
    ArchiveError,
    decompress_chunks,
    members,
)
from heatledger.sources.workspace import materialize

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2 << 20
_MAX_COALESCE_GAP_BYTES = 16 << 10

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path (an unescaped URI) to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` file in a folder."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    ).select("path")


def read_index_entries(archives: DataFrame) -> DataFrame:
    """Return one row per record: ``path``, ``member``, its ``offset`` and ``length`` in the ZIP file, and ``url``.

    Unindexed WARC members are scanned record by record instead. Null paths are dropped and the rest are
    deduplicated. A corrupt archive, or one with ZIP-compressed WARC members, fails the job and reports its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_archive(path) as file:
                for entries in batched(_iter_entries(file), 10_000):
                    yield _to_record_batch(
                        [(path, *entry) for entry in entries], _ENTRY_SCHEMA
                    )

    # Path rows are tiny but expensive to process, so set an explicit partition count that AQE will not coalesce.
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = (
        archives.select("path").dropna().repartition(num_partitions, "path").distinct()
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def read_records(entries: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Read the record for each index entry, coalescing nearby byte ranges into a single read.

    Returns:
        ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to`` (a record ID), ``url``, all WARC ``headers``
        keyed by lowercase name, ``http_status``, the raw ``payload``, and ``payload_digest``. The digest is computed
        from the payload; revisit records have no payload and use the digest from their header.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, archive_rows in groupby(rows, itemgetter(0)):
            with _open_archive(path) as file:
                for group in _coalesce_ranges(row[1:] for row in archive_rows):
                    start, end = group[0][0], max(
                        offset + length for offset, length in group
                    )
                    data = file.read_at(end - start, start)
                    records = (
                        (offset, data[offset - start : offset - start + length])
                        for offset, length in group
                    )
                    yield _to_record_batch(
                        [
                            (path, offset, *_parse_record(record))
                            for offset, record in records
                        ],
                        _RECORD_SCHEMA,
                    )

    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    byte_range = expr(f"offset div {range_bytes}")
    locations = entries.select("path", "offset", "length").repartition(
        num_partitions, "path", byte_range
    )
    return locations.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response a revisit refers to, or null if there is none.

    ``records`` is scanned three times, so materialize it first. Responses with the same ID are deduplicated by
    keeping the one that sorts first by ``columns``.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = materialize(
        originals.agg(F.min(struct(*columns)).alias("original")), "originals"
    )
    revisits = (
        records.drop("original").where(is_revisit).join(originals, "refers_to", "left")
    )
    return (
        records.drop("original")
        .where(~is_revisit)
        .unionByName(revisits, allowMissingColumns=True)
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = resolve_file_system(path)
    with fs.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ArchiveError(f"{path}: {error}") from error


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _iter_entries(file: pa.NativeFile) -> Iterator[tuple[str, int, int, str | None]]:
    all_members = list(members(file))
    warcs = {
        posixpath.basename(member.name): member
        for member in all_members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    if any(member.method != STORED for member in warcs.values()):
        raise ArchiveError("WARC members must be stored, not compressed by ZIP")
    unindexed = dict(warcs)
    for index in (
        member
        for member in all_members
        if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name)
    ):
        content = (
            decompress_chunks(index.content(file), GZIP_WINDOW)
            if index.name.endswith(".gz")
            else index.content(file)
        )
        for line in _iter_lines(content):
            if line.startswith(b"!") or b" {" not in line:
                continue
            fields = json.loads(line[line.index(b" {") :])
            name = posixpath.basename(fields["filename"])
            offset = int(fields["offset"])
            length = int(fields["length"])
            if (
                name not in warcs
                or not 0 <= offset < offset + length <= warcs[name].size
            ):
                raise ArchiveError(
                    f"{index.name} points outside the archive's WARC members"
                )
            unindexed.pop(name, None)
            yield warcs[name].name, warcs[name].offset + offset, length, fields.get(
                "url"
            )
    for member in unindexed.values():
        offset = member.offset
        end = member.offset + member.size
        while offset < end:
            length, headers = _scan_record(file, offset, end)
            yield member.name, offset, length, headers.get("warc-target-uri")
            offset += length


def _scan_record(
    file: pa.NativeFile, offset: int, end: int
) -> tuple[int, dict[str, str]]:
    """Scan the unindexed record at ``offset`` and return its length and headers."""
    chunks = (
        file.read_at(min(1 << 16, end - pos), pos)
        for pos in range(offset, end, 1 << 16)
    )
    if file.read_at(2, offset) != _GZIP_MAGIC:
        headers, block_start = _parse_headers(next(chunks))
        return (
            min(
                block_start + int(headers["content-length"]) + len(_BLANK_LINE),
                end - offset,
            ),
            headers,
        )
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    length = 0
    headers = None
    for chunk in chunks:
        decompressed = decompressor.decompress(chunk)
        headers = headers or _parse_headers(decompressed)[0]
        length = length + len(chunk)
        if decompressor.eof:
            return length - len(decompressor.unused_data), headers
    raise ArchiveError("the last record ends early")


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges that are close enough to fetch in a single read."""
    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > _MAX_COALESCE_GAP_BYTES
            or offset + length - group[0][0] > _READ_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    yield group


def _parse_headers(record: bytes) -> tuple[dict[str, str], int]:
    """Return the WARC headers keyed by lowercase name, and the offset of the content block."""
    end = record.find(_BLANK_LINE)
    if not record.startswith(b"WARC/") or end < 0:
        raise ArchiveError("expected a WARC record")
    lines = re.sub(r"\r\n[ \t]+", " ", record[:end].decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + len(
        _BLANK_LINE
    )


def _parse_record(data: bytes) -> tuple:
    record = (
        zlib.decompress(data, GZIP_WINDOW) if data.startswith(_GZIP_MAGIC) else data
    )
    headers, start = _parse_headers(record)
    end = start + int(headers["content-length"])
    if end > len(record):
        raise ArchiveError("a record ends early")
    status = None
    if headers.get("content-type", "").startswith("application/http"):
        if status_line := re.match(rb"HTTP/\S+ (\d{3})", record[start : start + 32]):
            status = int(status_line[1])
        header_end = record.find(_BLANK_LINE, start, end)
        start = end if header_end < 0 else header_end + len(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        payload = None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        payload = record[start:end]
        digest = payload_digest(record[start:end])
    warc_fields = (
        headers.get(f"warc-{name}")
        for name in ("type", "record-id", "refers-to", "target-uri")
    )
    return *warc_fields, headers, status, payload, digest
