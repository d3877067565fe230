"""Training corpus pipeline: quality filtering, deduplication, decontamination, PII redaction and source mixing.

Every stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. Every stage accepts empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heatledger.llm.decontamination import drop_contaminated
from heatledger.llm.mixing import mix_sources, compute_source_rates
from heatledger.llm.personal_data import redact_personal_data
from heatledger.llm.queries import MIN_QUALITY_SCORE, fit_quality_model, read_table
from heatledger.llm.similarity_join import drop_near_duplicates
from heatledger.sources.workspace import new_folder, scratch, write_and_read


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    The classifier is trained on the labelled documents in ``sf_dir`` rather than ``docs``, so any batch can be
    filtered. Null text is scored as an empty string. If there are no labelled documents, all rows are kept.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.judgement(col("text")).score >= MIN_QUALITY_SCORE)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates (80% similarity on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of a ``benchmark`` passage. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and updating ``n_chars`` where the text changes."""
    return redact_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs, compute_source_rates(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("personal_data", redact_documents),
    ("source_mixing", resample_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = new_folder(spark, name)
        with scratch(spark):
            docs = write_and_read(stage(spark, docs, sf_dir), output_dir)
    return docs
