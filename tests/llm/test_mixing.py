import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql.functions import col

from heatledger.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from heatledger.llm.queries import build_source_mix
from tests.llm.corpus import documents, sample_rows, with_clashing_columns
from tests.rows import collect_tuples
from tests.sessions import LARGE_TABLE_SETTINGS, override_settings

SCHEMA = "doc_id long, text string, source string"


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    rows = list(
        product(
            (0.0, 1e-9, 0.1, 0.5, 0.9, 1 - 1e-9), (1e-6, 0.3, 1.0, 7.5, 32.0, 600.0)
        )
    )
    result = spark.createDataFrame(rows, "u double, mean double").withColumn(
        "k", poisson_quantile(col("u"), col("mean"))
    )
    assert collect_tuples(result) == sorted(
        (*row, reference_quantile(*row)) for row in rows
    )


def test_poisson_sampling_matches_target_source_weights(spark):
    source_sizes = {
        "large": 6000,
        "small": 300,
        "tiny": 1,
        None: 1000,
        "unwanted": 2699,
    }
    rows = [
        (i, "0123456789", source)
        for i, source in enumerate(Counter(source_sizes).elements())
    ]
    docs = documents(spark, rows, SCHEMA)
    rates = compute_source_rates(
        docs, {"large": 3, "small": 3, "tiny": 2, None: 2, "absent": 5}, scale=2
    )
    assert dict(collect_tuples(rates, "source", "rate")) == pytest.approx(
        {"large": 1, "small": 20, "tiny": 4000, None: 4, "unwanted": 0}
    )

    mixed = mix_sources(docs, rates).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"large": 6000, "small": 6000, "tiny": 4000, None: 4000}, rel=0.06
    )
    assert len({(row.doc_id, row.copy_id) for row in mixed}) == len(mixed)
    copy_histogram = Counter(
        Counter(row.doc_id for row in mixed if row.source == "large").values()
    )
    assert [copy_histogram[k] / 6000 for k in (1, 2, 3)] == pytest.approx(
        [0.368, 0.184, 0.061], abs=0.02
    )
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert sum(row.source == "tiny" for row in mixed[:2000]) == pytest.approx(
        400, rel=0.2
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark, [(i, "x" * (1 + i % 7), f"s{i % 5 // 2}") for i in range(300)], SCHEMA
    )
    rates = compute_source_rates(docs)
    mixed = mix_sources(docs, rates).collect()
    with override_settings(spark, LARGE_TABLE_SETTINGS):
        assert mix_sources(docs.repartition(7), rates).collect() == mixed
    assert mix_sources(docs, rates, seed=1).collect() != mixed


def test_heavily_duplicated_row_keeps_weight_and_is_shuffled_uniformly(spark):
    rows = [(None, "same", "hot")] * 2000 + [(i, "else", "cold") for i in range(4000)]
    docs = documents(spark, rows, SCHEMA)
    mixed = mix_sources(docs, compute_source_rates(docs, exponent=0)).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"hot": 3000, "cold": 3000}, rel=0.06
    )
    assert len({row.shuffle_key for row in mixed}) == len(mixed)
    assert sum(row.source == "hot" for row in mixed[:1000]) == pytest.approx(
        500, rel=0.15
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, "x" * 100_000, "a"),
        (None, None, "a"),
        (2, "", "a"),
        (2, "", "a"),
        (3, None, "textless"),
        (4, "y", None),
    ]
    docs = with_clashing_columns(
        documents(spark, rows, SCHEMA), "draw", "copies", "part", "rate"
    )
    mixed = mix_sources(docs, compute_source_rates(docs, exponent=1, scale=20))
    copy_counts = Counter(collect_tuples(mixed, "doc_id", "draw", "part"))
    assert copy_counts.keys() == {
        (doc_id, "mine", "mine") for doc_id in (None, 1, 2, 4)
    }
    assert mixed.filter("doc_id = 2 AND copy_id = 0").count() == 2
    assert mixed.first().rate == pytest.approx(20)


def test_empty_input_and_zero_weights_return_no_rows(spark):
    empty_docs = documents(spark, [], SCHEMA)
    single_doc = documents(spark, [(1, "x", "a")], SCHEMA)
    assert (
        mix_sources(empty_docs, compute_source_rates(empty_docs)).collect()
        == mix_sources(single_doc, compute_source_rates(single_doc, {})).collect()
        == []
    )
    with pytest.raises(ValueError):
        compute_source_rates(single_doc, {"a": -1})


def test_query_approximately_preserves_row_count(spark, sample_dir):
    assert build_source_mix(spark, sample_dir).count() == pytest.approx(
        len(sample_rows(sample_dir, "documents", "doc_id")), rel=0.12
    )
