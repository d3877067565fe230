import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from heatledger.llm.decontamination import (
    BenchmarkIndex,
    EditBudget,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from heatledger.llm.queries import detect_benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.rows import collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def fewest_edits(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`, using the full DP matrix."""
    code_points = np.array(list(map(ord, text)), dtype=int)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, dtype=int)
    for char in passage:
        costs = np.concatenate(
            (
                [costs[0] + 1],
                np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(char))),
            )
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs.min())


def brute_force(text, items, budget):
    text = " ".join(text.lower().split())
    for item_id, item in (
        (item_id, " ".join(item.lower().split())) for item_id, item in items
    ):
        length = min(len(item), budget.passage_chars)
        distances = {
            start: fewest_edits(item[start : start + length], text)
            for start in range(len(item) - length + 1)
        }
        match_starts = [
            start
            for start in distances
            if distances[start] <= length * budget.edits // budget.passage_chars
        ]
        if match_starts and length >= budget.min_chars:
            yield item_id, min(distances.values()), len(
                {start + offset for start in match_starts for offset in range(length)}
            )


def add_typos(text, n_edits, rng):
    """Return `text` with up to `n_edits` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(("", "a", "É", " "))
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    "budget",
    [
        EditBudget(24, 3, 10, 4),
        EditBudget(30, 5, 12, 3),
        EditBudget(12, 0, 5, 5),
        EditBudget(),
    ],
)
def test_candidate_filter_and_banded_edit_distance_find_all_matches(budget):
    rng = random.Random(budget.passage_chars)
    lengths = [
        rng.randrange(budget.min_chars - 2, budget.passage_chars * 3 // 2)
        for _ in range(7)
    ]
    items = [(i, random_text(i, 40, 12)[:length]) for i, length in enumerate(lengths)]
    items.append((7, "ab" * budget.min_chars))

    def make_noisy_excerpt():
        excerpt = rng.choice(items)[1][rng.choice((0, 0, 2, 7)) :]
        prefix = random_text(rng.random(), rng.randrange(3), 12)
        return prefix + add_typos(excerpt, rng.randrange(budget.edits + 3), rng)

    texts = [
        " ".join(make_noisy_excerpt() for _ in range(rng.randrange(3)))
        for _ in range(70)
    ]
    expected = [sorted(brute_force(text, items, budget)) for text in texts]
    assert [
        sorted(matches) for matches in BenchmarkIndex(items, budget).search(texts)
    ] == expected
    assert 10 < sum(map(bool, expected)) < 60


def test_searches_entire_text_with_millions_of_index_hits():
    items = [(1, "a" * 200), (2, random_text(2, 30))]
    matches_per_text = BenchmarkIndex(items, EditBudget()).search(
        ["a" * 25_000 + items[1][1], "b"]
    )
    assert [sorted(matches) for matches in matches_per_text] == [
        [(1, 0, 200), (2, 0, len(items[1][1]))],
        [],
    ]


def test_handles_edge_cases_in_both_inputs_regardless_of_block_size(spark):
    first = random_text(1, 30)
    second = random_text(2, 30)
    benchmark = spark.createDataFrame(
        [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "one")],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (20, first.upper().replace(" ", " \n")),
        (None, f"{random_text(3, 50_000)} {second} {first}"),
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), *contaminated_rows, contaminated_rows[0]],
        ),
        "matches",
        "item_id",
    )

    flagged = flag_contaminated(docs, benchmark)
    expected = [(None, 0, len(second)), (1, 0, len(first))]
    assert collect_tuples(flagged.filter("contaminated"), "doc_id", "matches") == [
        (None, expected),
        (20, expected[1:]),
        (20, expected[1:]),
    ]
    small_block_matches = find_benchmark_matches(
        col("text"), benchmark, block_chars=100
    )
    assert flagged.filter(col("matches") != small_block_matches).isEmpty()
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_tuples(
        clean_docs, "doc_id", "text"
    ) == list(enumerate(EDGE_CASE_TEXTS))


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, random_text(1, 30))])
    benchmark = spark.createDataFrame([(1, random_text(1, 30))], ITEMS_SCHEMA)
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(docs, spark.createDataFrame([], ITEMS_SCHEMA)).count() == 1
    assert (
        drop_contaminated(
            docs, spark.createDataFrame([(1, "short")], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_rejects_edit_budget_exceeding_qgram_lemma_bound():
    with pytest.raises(ValueError):
        EditBudget(passage_chars=50, edits=5, gram_chars=10)


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [text for (text,) in sample_rows(sample_dir, "benchmark", "text")]
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in detect_benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= len(exact_match_ids) + 2
    )
