"""Write web pages as ZIP-packaged web archives (WACZ) containing gzipped WARC records and a CDXJ index."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import math
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from heatledger.llm.archive_reader import resolve_file_system, payload_digest
from heatledger.llm.rows import salt_duplicate_keys
from heatledger.sources.files import HadoopFileSystem
from heatledger.sources.workspace import materialize

PAGE_ID_HEADER = "WARC-Page-ID"

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_OVERHEAD_BYTES = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
) -> DataFrame:
    """Write pages to WACZ archives, with one WARC record per row.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: one page with the smallest ID (nulls last) is stored as a response record,
    and the rest as revisit records that refer to it. Duplicate rows each get their own record. A page without a URL
    is assigned a URN.

    Task retries are idempotent: an archive's name and contents depend only on its pages, and it is committed by
    renaming a temporary file.

    Args:
        pages: Rows with ``page_id``, ``url`` and ``html``. Other columns are ignored.
        folder: Output directory. Must not already contain archives.
        captured_at: UTC capture time written to the records.
        archive_bytes: Target HTML size per archive. A task holds the whole archive in memory.

    Returns:
        One row per archive with its ``path``, number of ``records`` and size in ``bytes``. Empty input produces
        no archives.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    if fs.matches("*.wacz"):
        raise FileExistsError(f"{folder} already holds archives")
    fs.make_folder("")

    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    pages = salt_duplicate_keys(
        pages.withColumn("key", xxhash64("page_id", "payload")), "key"
    )
    pages = pages.withColumn("sha1", unhex(F.sha1("payload")))
    digests = materialize(
        pages.select("page_id", "key", "sha1", length("payload").alias("bytes")),
        "digests",
    )
    total_bytes = (
        digests.select(F.sum(col("bytes") + _RECORD_OVERHEAD_BYTES)).first()[0] or 0
    )
    archive_id = pmod("key", lit(max(math.ceil(total_bytes / archive_bytes), 1))).alias(
        "archive"
    )

    duplicates = digests.filter(col("bytes") >= min_revisit_bytes).groupBy("sha1")
    first_key = F.min(struct(isnull("page_id"), "page_id", "key")).getField("key")
    duplicates = duplicates.agg(
        first_key.alias("first_key"), count("*").alias("copies")
    ).filter("copies > 1")
    revisit_lookup = (
        digests.join(materialize(duplicates, "repeated"), "sha1")
        .select(archive_id, "sha1", "first_key")
        .distinct()
    )
    cogrouped = (
        pages.select(archive_id, "*")
        .groupBy("archive")
        .cogroup(revisit_lookup.groupBy("archive"))
    )
    write = partial(_write_archive, fs.absolute(""), captured_at)
    archive_stats = cogrouped.applyInArrow(
        lambda group, repeats: write(group, repeats),
        "path string, records long, bytes long",
    )
    return materialize(archive_stats, "archives")


def _record_id(key: int, sha1: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{key} {sha1.hex()}')}>"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), the sort key for web archive indexes."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _build_records(
    pages: pa.Table, first_keys: dict[bytes, int], date: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the CDXJ index fields and gzipped WARC record for each page."""
    columns = pages.select(["page_id", "url", "payload", "key", "sha1"]).to_pydict()
    for page_id, url, payload, key, sha1 in zip(*columns.values()):
        record_id = _record_id(key, sha1)
        original_id = _record_id(first_keys.get(sha1, key), sha1)
        is_revisit = original_id != record_id
        url = quote(url, safe=punctuation) if url else record_id.strip("<>")
        digest = f"sha1:{payload_digest(payload)}"
        http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        block = http_headers.encode() + (b"" if is_revisit else payload)
        warc_headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": original_id if is_revisit else None,
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            PAGE_ID_HEADER: page_id,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        header_text = "".join(
            f"{name}: {value}\r\n"
            for name, value in warc_headers.items()
            if value is not None
        )
        fields = {
            "url": url,
            "mime": "warc/revisit" if is_revisit else "text/html",
            "status": "200",
            "digest": digest,
        }
        yield fields, gzip.compress(
            f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0
        )


def _build_archive_members(
    pages: pa.Table, first_keys: dict[bytes, int], captured_at: datetime
) -> dict[str, bytes]:
    """Return the contents of each file in a WACZ archive, keyed by member name."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    warc = bytearray()
    index = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    for fields, record in _build_records(pages, first_keys, date):
        location = {
            "filename": _WARC_NAME,
            "offset": str(len(warc)),
            "length": str(len(record)),
        }
        index.append(
            f"{_surt_key(fields['url'])} {timestamp} {json.dumps(fields | location)}\n"
        )
        page_entries.append({"url": fields["url"], "ts": date})
        warc += record
    contents = {
        f"archive/{_WARC_NAME}": bytes(warc),
        "indexes/index.cdxj": "".join(sorted(index)).encode(),
        "pages/pages.jsonl": "".join(
            f"{json.dumps(page)}\n" for page in page_entries
        ).encode(),
    }
    digests = {
        name: hashlib.sha256(data).hexdigest() for name, data in contents.items()
    }
    resources = [
        {
            "name": name.split("/")[1],
            "path": name,
            "hash": f"sha256:{digests[name]}",
            "bytes": len(data),
        }
        for name, data in contents.items()
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    return contents | {"datapackage.json": json.dumps(manifest).encode()}


def _write_archive(
    folder: str, captured_at: datetime, pages: pa.Table, repeats: pa.Table
) -> pa.Table:
    pages = pages.sort_by([(name, "ascending") for name in ("page_id", "key")])
    first_keys = dict(
        zip(repeats["sha1"].to_pylist(), repeats["first_key"].to_pylist())
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in _build_archive_members(
            pages, first_keys, captured_at
        ).items():
            compression = (
                zipfile.ZIP_STORED if name.endswith(".gz") else zipfile.ZIP_DEFLATED
            )
            archive.writestr(zipfile.ZipInfo(name), data, compression)

    path = f"{folder}/pages-{pages['archive'][0].as_py():08d}.wacz"
    fs, name = resolve_file_system(path)
    temp_path = f"{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        file.write(buffer.getvalue())
    fs.move(temp_path, name)
    return pa.table(
        {"path": [path], "records": [pages.num_rows], "bytes": [buffer.tell()]}
    )
