import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from heatledger.llm import similarity_join
from heatledger.llm.queries import find_similar_documents
from heatledger.llm.similarity_join import (
    SimilarityConfig,
    drop_near_duplicates,
    required_matches,
    group_similar_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    split_words,
    with_clashing_columns,
)
from tests.rows import collect_tuples


def brute_force(rows, width, threshold):
    def extract_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingle_sets, (numerator, denominator) = [
        extract_shingles(text) for _, text in rows
    ], Fraction(str(threshold)).as_integer_ratio()
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and overlap * denominator
            >= (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap) * numerator
        ):
            degrees.update((a, b))
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (rows[i][0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(rows))
    )


def make_near_duplicate_chains(seed):
    """Build chains of near-duplicates by successive edits, so many pairs fall close to any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        random_text((seed, length), length, 300).split()
        for length in (2, 6, 12, 25, 60, 90, 150)
    ]
    for _ in range(330):
        words = list(rng.choice(texts))
        for _ in range(rng.choice((0, 1, 1, 2))):
            pos = rng.choice((0, len(words), rng.randrange(len(words) + 1)))
            words[pos : pos + rng.randrange(3)] = random_text(
                rng.random(), rng.randrange(3), 6
            ).split()
        texts.append(words)
    doc_ids = rng.sample(range(-100, 5000), len(texts))
    return [
        (doc_id, rng.choice((str, str.upper))(" ".join(words)))
        for doc_id, words in zip(doc_ids, texts)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [(4, 0.85, 1 << 17), (5, 0.8, 900), (1, 0.5, 2000), (2, 1, 500)],
)
def test_clusters_and_link_counts_match_brute_force_on_edge_cases(
    spark, as_if_large, width, threshold, block
):
    rows = make_near_duplicate_chains(width)
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2, 6000),
        rows[5],
        (rows[6][0], rows[3][1]),
        (None, rows[4][1]),
        (None, "É"),
        (7000, "é"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "shard", "node", "digest", "n_shingles"
    )
    result = group_similar_documents(
        docs,
        SimilarityConfig(width, threshold),
        shard_bytes=40_000,
        block_shingles=block,
    )
    assert Counter(collect_tuples(result)) == brute_force(rows, width, threshold)


@pytest.mark.parametrize("is_large", [False, True])
def test_templated_pages_link_directly_or_transitively(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    # Pages with 2 extra words match each other. Pages with 6 match only the unmodified template, if present.
    texts = [random_text("bare", 40), random_text("bare", 40)]
    for template, n_extra_words in (("alike", 2), ("apart", 6), ("bare", 6)):
        texts += [
            f"{random_text(template, 40)} {random_text((template, page % 20), n_extra_words)}"
            for page in range(23)
        ]
    rows = list(enumerate(reversed(texts)))
    result = Counter(collect_tuples(group_similar_documents(documents(spark, rows))))
    assert result == brute_force(rows, 5, 0.8)
    assert {row[3] for row in result} == {0, 1, 2, 3, 22, 24}


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result = group_similar_documents(documents(spark, rows), SimilarityConfig(1, 0.85))
    assert collect_tuples(result) == [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)]


def test_prefix_is_extended_only_when_it_reduces_cost():
    assert (
        required_matches(
            np.array([50, 50, 50, 50, 50, 9000, 9000]), shortest=3, size=400
        )
        == 3
    )
    assert required_matches(np.array([1, 1, 1, 9000, 9000]), shortest=3, size=400) == 1
    assert required_matches(
        np.array([50] * 40), shortest=3, size=10
    ) < required_matches(np.array([50] * 40), 3, 400)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, other_text),
        (None, other_text),
        (8, ""),
        (9, None),
    ]
    docs = with_clashing_columns(documents(spark, rows), "turn", "first")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[:3] for row in collect_tuples(deduplicated)] == [
        (None, other_text, "mine"),
        (3, f"{text} more", "mine"),
        (8, "", "mine"),
        (9, None, "mine"),
    ]


def make_dense_duplicate_clusters():
    """Build two large clusters with shared edits, near misses, exact duplicates and chains connecting them."""
    rng = random.Random(0)
    base_words = random_text("line", 150).split()
    texts = [base_words[start : start + 80] for start in range(0, 70, 6)]
    for original in (base_words[:80], base_words[36:116]):
        for _ in range(150):
            words = list(original)
            for pos in rng.sample(range(80), rng.choice((1, 1, 2, 2, 3, 6))):
                words[pos] = rng.choice(("this", "that"))
            texts.append(words)
    texts += [
        [*base_words[:80], *random_text(("page", page), 12).split()]
        for page in range(5)
    ]
    return list(zip(rng.sample(range(5000, 9000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(("width", "block"), [(5, 900), (3, 2000)])
def test_deduplication_of_large_clusters_matches_brute_force(
    spark, as_if_large, width, block
):
    rows = make_dense_duplicate_clusters() + make_near_duplicate_chains(width)
    deduplicated = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(width), block_shingles=block
    )
    assert collect_tuples(deduplicated, "doc_id") == sorted(
        {(row[2],) for row in brute_force(rows, width, 0.8)}
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(4, 0.85, 900), (3, 0.8, 2000)]
)
def test_link_counts_in_large_clusters_match_brute_force(
    spark, as_if_large, width, threshold, block
):
    rows = make_dense_duplicate_clusters()
    rows += [
        (None, f"{random_text('line', 80)} {random_text(page % 30, 1 + page % 3, 9)}")
        for page in range(50)
    ]
    result = group_similar_documents(
        documents(spark, rows), SimilarityConfig(width, threshold), block_shingles=block
    )
    assert Counter(collect_tuples(result)) == brute_force(rows, width, threshold)


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(ratio, tile):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(similarity_join, "_link_tile", fail_if_called)
    words = [f"w{i}" for i in range(300)]
    rows = [
        (i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]])) for i in range(300)
    ]
    result = group_similar_documents(documents(spark, rows), block_shingles=5000)
    assert collect_tuples(result) == [(i, 296, 0, 299) for i in range(300)]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_documents(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert Counter(
        collect_tuples(find_similar_documents(spark, sample_dir))
    ) == brute_force(rows, 4, 0.85)
