import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from heatledger.llm.quality_model import (
    AttentionPass,
    Bags,
    QualityModel,
    TrainingConfig,
    init_weights,
)
from heatledger.llm.queries import (
    fit_quality_model,
    is_held_out,
    compute_quality_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.rows import collect_tuples

LABELS_SCHEMA = "doc_id long, label int"
FAST_TRAINING = TrainingConfig(steps=300)


def make_corrupted_documents(n_docs):
    """Yield ten-passage documents, corrupting one passage with symbols in every other document."""
    for doc_id in range(n_docs):
        passages = [random_text((doc_id, i), 64) for i in range(10)]
        corrupted_index = random.Random(doc_id).randrange(10) if doc_id % 2 else None
        if corrupted_index is not None:
            passages[corrupted_index] = passages[corrupted_index].replace("a", "#")
        yield doc_id, "\n".join(passages), corrupted_index


def test_gradients_match_finite_differences():
    bags = Bags.of(
        pa.array([random_text(1, 30), "A!! B!!", "", random_text(2, 50, 3)]), 8
    )
    labels = np.array([1, 0, 0, 0.5])
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_weights(TrainingConfig()).items()
    }

    def compute_loss(weight_overrides):
        scores = AttentionPass(weights | weight_overrides, bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in AttentionPass(weights, bags).gradients(labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_diff, rel=1e-4)


def test_attention_identifies_corrupted_passage_from_document_labels(spark):
    rows = list(make_corrupted_documents(400))
    docs = documents(spark, rows, "doc_id long, text string, spoiled long")
    labels = spark.createDataFrame(
        [
            (doc_id, int(corrupted_index is None))
            for doc_id, _, corrupted_index in rows[:300]
        ],
        LABELS_SCHEMA,
    )
    predictions = (
        QualityModel.fit(docs, labels, FAST_TRAINING)
        .score(docs.filter("doc_id >= 300"))
        .collect()
    )
    assert all(
        (row.score >= 0.5) == (row.spoiled is None) and row.n_passages == 10
        for row in predictions
    )
    assert all(
        row.top_passage == row.spoiled for row in predictions if row.spoiled is not None
    )


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), (3, "one"), (None, "one")]
    docs = with_clashing_columns(documents(spark, rows), "score", "label", "features")
    labels = spark.createDataFrame(
        [(0, 0), (3, 1), (3, 0), (4, None), (5, 7), (None, 1), (6, 1), (7, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    scores = set(
        collect_tuples(
            QualityModel.fit(docs, labels, TrainingConfig(steps=20)).score(docs),
            "text",
            "score",
        )
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    refitted_model = QualityModel.fit(
        docs.repartition(5), labels, TrainingConfig(steps=20)
    )
    assert set(collect_tuples(refitted_model.score(docs), "text", "score")) == scores


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_documents=0), TrainingConfig(max_bytes=10)]
)
def test_model_without_training_data_returns_neutral_score(spark, training):
    docs = documents(spark, [(1, "some text")])
    model = QualityModel.fit(
        docs, spark.createDataFrame([(1, 0)], LABELS_SCHEMA), training
    )
    assert collect_tuples(model.score(docs), "score") == [(0.5,)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        QualityModel.fit(docs, spark.createDataFrame([], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = documents(spark, [(doc_id, random_text(doc_id, 9)) for doc_id in range(30)])
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("quality"))
    flipped_labels = labels.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    assert np.array_equal(
        *(
            fit_quality_model(docs, label_set).weights["output"]
            for label_set in (labels, flipped_labels)
        )
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    predictions = dict(
        collect_tuples(
            compute_quality_scores(spark, sample_dir).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    labels = [
        row
        for row in sample_rows(sample_dir, "labels", "doc_id", "quality")
        if row[0] in predictions
    ]
    assert (
        sum(predictions[doc_id] == quality for doc_id, quality in labels)
        >= 0.97 * len(labels)
        > 0
    )
