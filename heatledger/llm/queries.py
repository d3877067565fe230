"""Queries that run the corpus operators. Each takes a SparkSession and a data directory and returns a DataFrame.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
)

from heatledger.llm.archive_reader import (
    read_index_entries,
    read_records,
    resolve_revisits,
)
from heatledger.llm.archive_writer import PAGE_ID_HEADER, write_archives
from heatledger.llm.decontamination import flag_contaminated
from heatledger.llm.line_rules import clean_lines
from heatledger.llm.mixing import mix_sources, compute_source_rates
from heatledger.llm.personal_data import LEARNED_KIND, SEED_KINDS, find_personal_data
from heatledger.llm.quality_model import QualityModel
from heatledger.llm.repeated_passages import remove_repeated_passages
from heatledger.llm.similarity_join import SimilarityConfig, group_similar_documents
from heatledger.llm.token_counts import count_tokens, resolve_tokenizer_path
from heatledger.llm.words import split_words
from heatledger.sources.workspace import materialize, new_folder

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3
TOKENIZER = "piece_bpe_32k.model"

# The pages have no capture timestamp, but WARC records require one.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on the ``quality`` labels, excluding the holdout set."""
    return QualityModel.fit(
        docs,
        labels.filter(~is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    kept_sha256 = sha2(array_join(split_words(col("kept_text")), " "), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def summarise_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise personal data per document: counts by kind, a digest of the seed spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(LEARNED_KIND)).cast("long").alias(f"n_{LEARNED_KIND}"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder with deduplicated payloads, then read back and return the records."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"),
        new_folder(spark, "wacz"),
        UNKNOWN_CAPTURE_TIME,
    )
    records = read_records(read_index_entries(archives)).select(
        try_element_at("headers", lit(PAGE_ID_HEADER.lower()))
        .cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    return resolve_revisits(
        materialize(records, "records"), "page_id", "payload_bytes"
    ).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled mix the size of the corpus, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_source_rates(docs))


def compute_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return token_counts.select("doc_id", "n_tokens")


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and highest-attention passage."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_quality_model(docs, read_table(spark, data_dir, "labels"))
        .score(docs)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
            *("n_passages", "top_passage", "top_attention"),
        )
    )


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 85% Jaccard similarity of four-word shingles."""
    return group_similar_documents(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def evaluate_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, how much line cleaning removes, and whether it is kept."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        size("failed_lines").cast("long").alias("n_failed_lines"),
        "lost_share",
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark text, with the matched items, matched length and minimum edit distance."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
        aggregate(
            "matches.matched_chars", expr("0L"), lambda acc, chars: acc + chars
        ).alias("matched_chars"),
        array_min("matches.edits").alias("fewest_edits"),
    )
