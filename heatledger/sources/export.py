r"""Read and write the trend table as a delimited database export.

Files are tab-separated with a header, in the MySQL and PostgreSQL text dump format: ``\N`` is null,
and backslashes, tabs and line breaks in strings are escaped. Each record occupies exactly one line,
so Spark can split large files across tasks. Optional gzip compression reduces files to about a fifth of the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    replace,
    split,
    transform,
    when,
)

from heatledger.schemas import READINGS

_NULL = "\\N"
_BACKSLASH = "\\"
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
_FORMAT = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable, so cap the number of records per file.
_GZIPPED = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


def _escape(text: Column) -> Column:
    text = replace(text, lit(_BACKSLASH), lit(2 * _BACKSLASH))
    for character, sequence in _ESCAPES.items():
        text = replace(text, lit(character), lit(sequence))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, sequence in _ESCAPES.items():
            segment = replace(segment, lit(sequence), lit(character))
        return segment

    # Split on escaped backslashes first so the second backslash cannot start another escape sequence.
    unescaped = array_join(
        transform(split(text, 4 * _BACKSLASH), unescape_segment), _BACKSLASH
    )
    return when(text.contains(_BACKSLASH), unescaped).otherwise(text)


def write_export(readings: DataFrame, export_dir: str, gzipped: bool = False) -> None:
    """Export readings to a new directory of TSV files, optionally gzipped."""
    fields = [
        _escape(col(name)).alias(name) if dtype == "string" else name
        for name, dtype in READINGS.types.items()
    ]
    options = _FORMAT | (_GZIPPED if gzipped else {})
    readings.select(*fields).write.options(
        **options, nullValue=_NULL, emptyValue=""
    ).csv(export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export using the trend table schema, failing on malformed lines or a mismatched header."""

    def parse_column(name: str, dtype: str) -> Column:
        # Spark's null handling cannot distinguish empty fields from nulls, so fields are read as strings.
        text = coalesce(name, lit(""))
        if dtype == "string":
            return when(text != _NULL, _unescape(text))
        cast_error = raise_error(concat(lit(f"{name} is not a {dtype}: "), text))
        return when(text != _NULL, coalesce(text.try_cast(dtype), cast_error))

    raw_df = (
        spark.read.schema(", ".join(f"{name} string" for name in READINGS.columns))
        .options(**_FORMAT, mode="FAILFAST", enforceSchema=False)
        .csv(export_dir)
    )
    return raw_df.select(
        *(
            parse_column(name, dtype).alias(name)
            for name, dtype in READINGS.types.items()
        )
    )
