"""Check that a duplicated row making up a third of the table does not cause partition skew."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, create_map, lit, parse_json

from heatledger.llm.archive_reader import read_index_entries, read_records
from heatledger.llm.archive_writer import write_archives
from heatledger.llm.rows import salt_duplicate_keys
from heatledger.llm.shards import Shards
from tests.llm.corpus import documents, random_text
from tests.rows import collect_tuples

ROWS = [(None, random_text("hot", 50))] * 500 + [
    (i, random_text(i, 50)) for i in range(1000)
]


@pytest.mark.parametrize("is_large", [False, True])
def test_salting_preserves_rows_and_assigns_unique_keys_independent_of_partitioning(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = [
        (n_copies % 4, f"t{n_copies}")
        for n_copies in (2, 3, 4, 5, 9, 10, 17)
        for _ in range(n_copies)
    ]
    rows += [(1, None), (1, None), (1, ""), (99, "alone")]
    keyed_docs = documents(spark, rows).withColumns(
        {
            "key": col("doc_id"),
            "count": create_map(lit("k"), "text"),
            "row": parse_json(lit("[1]")),
        }
    )
    result = collect_tuples(
        salt_duplicate_keys(keyed_docs, "key"), "doc_id", "text", "key"
    )
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert (
        len({key for _, _, key in result}) == len(rows) and (99, "alone", 99) in result
    )
    assert (
        collect_tuples(
            salt_duplicate_keys(keyed_docs.repartition(7), "key"),
            "doc_id",
            "text",
            "key",
        )
        == result
    )


def test_shards_are_balanced(spark):
    shards = Shards.of(documents(spark, ROWS), shard_bytes=30_000)
    shard_sizes = Counter(collect_tuples(shards.docs, "shard"))
    assert (
        shard_sizes.total() == len(ROWS)
        and max(shard_sizes.values()) < 2 * len(ROWS) / shards.count
    )


def test_archives_are_balanced_and_deduplicate_payloads(spark, tmp_path):
    pages = documents(spark, ROWS, "page_id long, html string").withColumn(
        "url", lit("https://example.org/")
    )
    archives = write_archives(
        pages, str(tmp_path), datetime(2024, 1, 1), archive_bytes=100_000
    )
    assert (
        max(row.records for row in archives.collect())
        < 2 * len(ROWS) / archives.count()
    )
    records = read_records(read_index_entries(archives)).collect()
    assert Counter(row.record_type for row in records) == {
        "response": 1001,
        "revisit": 499,
    }
    payloads = {row.record_id: row.payload for row in records}
    assert len(payloads) == len(ROWS)
    assert {payloads[row.refers_to] for row in records if row.refers_to} == {
        ROWS[0][1].encode()
    }
