from collections import Counter

from heatledger.llm.line_rules import clean_lines
from heatledger.llm.queries import evaluate_line_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    split_words,
    with_clashing_columns,
)
from tests.rows import collect_tuples

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\n \n \na b c\r\n<#>",
        *(random_text(size, 80, size) for size in range(2, 9)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "a b")]
    docs = with_clashing_columns(
        documents(spark, rows), "words", "lines", "Kept", "n_words"
    )
    result = clean_lines(docs)
    assert Counter(collect_tuples(result, *COUNT_COLUMNS)) == Counter(
        brute_force(*row) for row in rows
    )
    assert set(
        collect_tuples(result.filter("base_failed"), "words", "lines", "kept")
    ) == {("mine", "mine", False)}


def test_removes_only_lines_that_fail_a_rule(spark):
    body = f"{random_text(1, 120)}."
    failed_rule_by_line = {
        "Home | News | Contact": "navigation",
        body: None,
        "« Next page »": "navigation",
        "": None,
        "She said “enough!” [12]": None,
        "A heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "© 2024 Example. All Rights Reserved.": "boilerplate",
    }
    row = clean_lines(documents(spark, [(1, "\n".join(failed_rule_by_line))])).first()
    assert [tuple(failure) for failure in row.failed_lines] == [
        (i, rule) for i, rule in enumerate(failed_rule_by_line.values()) if rule
    ]
    assert row.clean_text == f"{body}\n\nShe said “enough!” [12]"
    assert row.kept


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    sentence = f"{random_text(1, 200)[:699]}."
    rows = [
        (removed_chars, f"{sentence}\n{'x' * removed_chars}")
        for removed_chars in (299, 300, 301)
    ]
    result = collect_tuples(
        clean_lines(documents(spark, rows)), "doc_id", "base_failed", "kept"
    )
    assert result == [(299, False, True), (300, False, True), (301, False, False)]


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_labels_without_shuffle(spark, sample_dir):
    result = evaluate_line_rules(spark, sample_dir)
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_tuples(result, *COUNT_COLUMNS) == sorted(
        brute_force(*row) for row in rows
    )
    predictions = dict(
        collect_tuples(result.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = sample_rows(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        predictions[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
