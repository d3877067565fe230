"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a b c \x1c d\x00e \x85",
    "😀 É é 😀\r\n",
    "x" * 70_000,
    "ab " * 30_000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    digit_to_letter = str.maketrans("0123456789", "aeioulmnst")
    return " ".join(
        str(rng.randrange(vocabulary) * 7919 % 100_003).translate(digit_to_letter)
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_clashing_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's temporary or output columns, plus one whose name needs escaping."""
    return docs.withColumns(
        dict.fromkeys((*column_names, "own_0", "row_key", "odd.`name"), lit("mine"))
    )


def sample_rows(input_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(input_dir: str, table: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{input_dir}/{table}.parquet"))
        return connection.sql(query).to_arrow_table()
