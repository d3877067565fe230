import gzip
import io
import json
import zipfile
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from heatledger.llm.archive_reader import (
    read_index_entries,
    list_archives,
    read_records,
    resolve_revisits,
)
from heatledger.llm.archive_writer import write_archives
from heatledger.llm.queries import archived_pages
from heatledger.llm.sql import ARCHIVED_PAGES_SQL
from heatledger.llm.zip_members import ArchiveError, members
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_sql,
    with_clashing_columns,
)
from tests.rows import collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 4, 15, 12)


def make_zip(contents, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in contents.items():
            archive.writestr(
                name,
                data,
                zipfile.ZIP_STORED if ".warc" in name else zipfile.ZIP_DEFLATED,
            )
    return buffer.getvalue()


def record(page_id):
    block = b"HTTP/1.1 404 Not Found\r\n\r\nbody %d" % page_id
    header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.org/{page_id}\r\n"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 20, 0])
def test_reads_members_of_zip_and_zip64_files(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "a.warc": b"PK\x05\x06" * 9,
        "é/empty.warc": b"",
        "small.warc": b"x",
        "long.txt": b"line\n" * 900_000,
    }
    data = make_zip(
        contents, comment=b"PK\x05\x06 is a decoy, as long as an end record PK\x05\x06"
    )
    assert (b"PK\x06\x06" in data) == (zip64_from < 100)
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(member.content(file)) for member in members(file)
    } == contents


@pytest.mark.parametrize("keep", [0, 10, -5])
def test_truncated_zip_raises_archive_error(keep):
    # Deliberately truncate the file so the central directory cannot be located.
    with pytest.raises(ArchiveError):
        list(members(pa.BufferReader(make_zip({"a.warc": b"x"})[:keep])))


def test_reads_third_party_archives_with_and_without_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
    first, second = (gzip.compress(record(page_id)) for page_id in (0, 1))
    byte_ranges = [
        {"offset": 0, "length": len(first)},
        {"offset": len(first), "length": len(second)},
    ]
    index_lines = [
        f"org,example)/ 2024 {json.dumps(byte_range | {'filename': 'a.warc.gz'})}\n".encode()
        for byte_range in byte_ranges
    ]
    contents = {
        "archive/a.warc.gz": first + second,
        "archive/b.warc": record(2) + record(3),
        "archive/c.warc.gz": gzip.compress(record(4)) + gzip.compress(record(5)),
        "indexes/index.cdx.gz": b"".join(
            map(gzip.compress, [b'!meta 0 {"format": "cdxj"}\n', *index_lines])
        ),
    }
    (tmp_path / "other one.wacz").write_bytes(make_zip(contents))
    records = read_records(
        read_index_entries(list_archives(spark, str(tmp_path))), range_bytes=200
    )
    expected = [
        (f"http://example.org/{page_id}", 404, b"body %d" % page_id)
        for page_id in range(6)
    ]
    assert collect_tuples(records, "url", "http_status", "payload") == expected


def test_reads_only_selected_records(spark, tmp_path):
    pages = documents(
        spark,
        [(i, f"http://example.org/{i}", random_text(i, 500)) for i in range(3)],
        PAGES_SCHEMA,
    )
    entries = read_index_entries(write_archives(pages, str(tmp_path), NOON))
    # Deliberately corrupt the middle record so that reading it fails.
    with next(tmp_path.glob("*.wacz")).open("r+b") as file:
        file.seek(entries.filter("url LIKE '%/1'").first().offset + 100)
        file.write(b"damage")
    assert read_records(entries.filter("url NOT LIKE '%/1'")).count() == 2
    with pytest.raises(PythonException, match="pages-00000000.wacz"):
        read_records(entries).collect()


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\nHTTP/1.1 200\r\n\r\n",
        random_text(1, 500_000),
    ]
    urls = (None, "", "http://é.example/a b {\r\nWARC-Type: x")
    rows = [(i, urls[i % 3], html) for i, html in enumerate(htmls * 2)]
    rows += [
        rows[3],
        (None, None, "one"),
        (None, None, "nameless"),
        (None, None, "nameless"),
        (-1, None, "x" * 70_000),
    ]
    pages = with_clashing_columns(
        documents(spark, rows, PAGES_SCHEMA), "archive", "payload", "sha1"
    )
    output_dir = tmp_path / "50% of it"
    archives = write_archives(pages, str(output_dir), NOON, archive_bytes=1 << 20)
    assert archives.count() > 1 and all(
        zipfile.ZipFile(path).testzip() is None for path in output_dir.iterdir()
    )

    records = read_records(read_index_entries(archives)).selectExpr(
        "*", "bigint(headers['warc-page-id']) AS page_id"
    )
    resolved_rows = resolve_revisits(records, "page_id", "payload").collect()
    assert Counter(
        (row.page_id, (row.original or row).payload.decode()) for row in resolved_rows
    ) == Counter((page_id, html or "") for page_id, _, html in rows)
    response_counts = Counter(
        row.page_id for row in resolved_rows if row.record_type == "response"
    )
    assert response_counts == dict.fromkeys((-1, 0, 2, 3, 4, 5, 7, 8, 9, None), 1)
    assert len({row.record_id for row in resolved_rows}) == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(pages, str(output_dir), NOON)


def test_small_payloads_skip_deduplication_and_archives_are_reproducible(
    spark, tmp_path
):
    pages = documents(
        spark, [(i, None, "ab" if i < 3 else "abc") for i in range(6)], PAGES_SCHEMA
    )
    archives = write_archives(pages, str(tmp_path / "a"), NOON, min_revisit_bytes=3)
    assert Counter(
        collect_tuples(read_records(read_index_entries(archives)), "record_type")
    ) == {("response",): 4, ("revisit",): 2}
    write_archives(pages.repartition(5), str(tmp_path / "b"), NOON, min_revisit_bytes=3)
    assert len({path.read_bytes() for path in tmp_path.glob("*/*.wacz")}) == 1


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_records(
            read_index_entries(
                write_archives(documents(spark, [], PAGES_SCHEMA), str(tmp_path), NOON)
            )
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    rows = [
        (5, "u", "é"),
        (2, "u", "é"),
        (3, None, None),
        (9, "u", ""),
        (4, "u", "other"),
    ]
    documents(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            archived_pages(spark, data_dir),
            run_sql(data_dir, "pages", ARCHIVED_PAGES_SQL),
        )
