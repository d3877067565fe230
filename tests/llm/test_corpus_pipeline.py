import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.rows import collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
CLEAN_TEXTS = {doc_id: random_text(doc_id, 150) for doc_id in range(60)}
BENCHMARK_ITEM = random_text("item", 30)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    # The low-quality texts, duplicates, benchmark contamination and email address are all synthetic.
    low_quality_texts = {
        doc_id: random_text(doc_id, 150).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    injected_texts = {
        200: CLEAN_TEXTS[1],
        201: f"{CLEAN_TEXTS[2]} and a little more",
        202: f"{random_text(202, 150)} {BENCHMARK_ITEM[:70]}X{BENCHMARK_ITEM[71:]}",
        203: f"{random_text(203, 150)} someone@example.org",
    }
    rows = [
        (doc_id, text, f"s{doc_id % 3}", len(text))
        for doc_id, text in (CLEAN_TEXTS | low_quality_texts | injected_texts).items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in (*range(40), *range(100, 120))
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_run_chains_stages(spark, planted_dir):
    docs, dropped_ids = spark.read.parquet(f"{planted_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = spark.createDataFrame(stage(spark, docs, planted_dir).toArrow())
        assert stage_output.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                {row.doc_id for row in docs.collect()}
                - {row.doc_id for row in stage_output.collect()}
            )
        )
        docs = stage_output
    assert dropped_ids == [list(range(100, 130)), [200, 201], [202], []]
    expected_texts = CLEAN_TEXTS | {203: f"{random_text(203, 150)} [EMAIL]"}
    assert collect_tuples(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert collect_tuples(corpus_pipeline.run(spark, planted_dir)) == collect_tuples(
        corpus_pipeline.resample_sources(spark, docs, planted_dir)
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, planted_dir, stage):
    rows = [
        (i or None, text, None, None)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, CLEAN_TEXTS[0], CLEAN_TEXTS[1], CLEAN_TEXTS[2]]
        )
    ] * 2
    docs = with_clashing_columns(
        documents(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "matches",
        "spans",
        "component_id",
    )
    result = stage(spark, docs, planted_dir)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert set(collect_tuples(result, "score", "matches", "spans", "component_id")) == {
        ("mine",) * 4
    }
    assert (
        stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), planted_dir).collect()
        == []
    )
