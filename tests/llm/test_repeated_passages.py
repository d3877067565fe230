import math
import random
from collections import Counter

import pytest

from heatledger.llm.queries import repeated_passages
from heatledger.llm.repeated_passages import remove_repeated_passages
from heatledger.llm.sql import REPEATED_PASSAGES_SQL
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_sql,
    split_words,
    with_clashing_columns,
)


def brute_force(rows, window):
    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in sorted(ranked_docs, key=lambda row: row[1]):
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank)
    for doc_id, rank, words in ranked_docs:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), frozenset(
            removed_positions
        ), tuple(w for i, w in enumerate(words) if i not in removed_positions)


def outcomes(result):
    for row in result.collect():
        removed_positions = frozenset(
            pos for span in row.removed for pos in range(*span)
        )
        yield row.doc_id, row.n_words, row.n_removed, removed_positions, tuple(
            split_words(row.kept_text)
        )


def make_overlapping_documents(seed):
    """Yield documents built from overlapping excerpts of a few passages with small vocabularies."""
    rng = random.Random(seed)
    passages = [
        random_text((seed, i), 60, vocabulary=4 + 20 * i).split() for i in range(5)
    ]
    for doc_id in rng.sample(range(-50, 500), 120):
        excerpts = [
            rng.choice(passages)[rng.randrange(50) :][: rng.randrange(30)]
            for _ in range(rng.randrange(5))
        ]
        yield doc_id, "".join(
            word + rng.choice((" ", " ", "\n", "\t "))
            for excerpt in excerpts
            for word in excerpt
        )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(13, 1 << 20), (13, 20_000), (4, 40_000), (1, 1 << 20)]
)
def test_deduplication_matches_brute_force_on_edge_cases(spark, window, shard_bytes):
    rows = list(make_overlapping_documents(window))
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2, 1000),
        rows[0],
        rows[1],
        (rows[2][0], rows[3][1]),
        (None, rows[4][1]),
    ]
    rows += [(None, random_text("nameless", 30))] * 2
    docs = with_clashing_columns(
        documents(spark, rows), "shard", "recipient", "n_words", "kept_text"
    )
    assert Counter(
        outcomes(remove_repeated_passages(docs, window, shard_bytes))
    ) == Counter(brute_force(rows, window))


def test_preserves_whitespace_and_intra_document_repeats(spark):
    rows = [
        (1, "a b c\n\na b c"),
        (2, "Title:\n\ta  b\nc\nEnd  é."),
        (3, None),
        (4, "xa b c"),
    ]
    text_by_id = {
        row.doc_id: row.kept_text
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert text_by_id == {
        1: "a b c\n\na b c",
        2: "Title:\n\tEnd  é.",
        3: None,
        4: "xa b c",
    }


def test_single_words_are_not_merged_across_documents(spark):
    words = [f"w{i}" for i in range(200)]
    result = remove_repeated_passages(
        documents(spark, enumerate([" ".join(words), *words])), window=1
    )
    assert sum(row.n_removed for row in result.collect()) == 200


def test_finds_all_passages_when_automaton_capacity_is_exceeded(spark):
    passages = [random_text(i, 150_000) for i in range(4)]
    result = remove_repeated_passages(
        documents(spark, [*enumerate(passages), (9, " new ".join(passages))])
    )
    assert result.filter("doc_id = 9").first().kept_text == "new new new "


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_scans_input_once(spark, sample_dir):
    result = repeated_passages(spark, sample_dir)
    assert_same_rows(result, run_sql(sample_dir, "documents", REPEATED_PASSAGES_SQL))
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
