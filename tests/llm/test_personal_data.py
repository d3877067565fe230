"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
from collections import Counter

from heatledger.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from heatledger.llm.queries import summarise_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.rows import collect_tuples

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def seed_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def detected_seed_spans(row):
    return [span[:3] for span in row.spans if span.kind != "identifier"]


def test_seed_spans_match_reference_regexes_on_random_texts(spark):
    fragments = (
        "a@b.c",
        "@",
        ".",
        "+",
        "-",
        " ",
        "_",
        "x",
        "1",
        "25",
        "0000000000007",
        "256",
        "(",
        ")",
        "😀",
        "é",
    )
    fragments += (
        "\n",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "9" * 30,
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    result = find_personal_data(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: detected_seed_spans(row) for row in result} == dict(
        enumerate(map(seed_spans, texts))
    )
    for row in result:
        learned_spans = [span for span in row.spans if span.kind == "identifier"]
        assert not any(
            span.start < end and start < span.end
            for span in learned_spans
            for _, start, end in detected_seed_spans(row)
        )


def chained_corpus():
    """Build rows for multi-step bootstrapping: seed emails -> "contact:" -> usernames -> "login=" -> new username."""
    lines = [f"contact: person{i}@example.org" for i in range(40)]
    lines += [
        f"{prefix}user_{i}" for i in range(8) for prefix in ("contact: ", "login=")
    ]
    lines += [
        "login=ghost_77",
        "order 10.0.0.1",
        *(f"order AB-{i:05d}" for i in range(30)),
    ]
    lines += ["ref once@example.org"] * 20 + ["ref XY-12345"]
    return [
        (doc_id, f"{random_text(doc_id, 2)} {line} {random_text(-doc_id, 2)}.")
        for doc_id, line in enumerate(lines, 1)
    ]


def test_bootstrapping_discovers_new_identifiers_across_iterations(spark, as_if_large):
    docs = documents(spark, chained_corpus())

    def count_identifiers(iterations):
        rows = find_personal_data(
            docs, BootstrapConfig(iterations=iterations)
        ).collect()
        return Counter(
            row.text[span.start : span.end]
            for row in rows
            for span in row.spans
            if span.kind == "identifier"
        )

    expected_counts = {f"user_{i}": 2 for i in range(8)}
    assert count_identifiers(1) == expected_counts
    assert count_identifiers(3) == expected_counts | {"ghost_77": 1}
    assert collect_tuples(learn_patterns(docs), "pattern") == [
        ("contact: _",),
        ("login=_",),
    ]


def test_redaction_handles_overlaps_edge_cases_and_column_name_collisions(spark):
    redactions = {
        "﻿😀 a@b.co, é 10.0.0.1﻿!": "﻿😀 [EMAIL], é [IP]﻿!",
        "x@1.2.3.4.5.6.7.8.org and +4222222222222": "[EMAIL] and [PHONE]",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "999.1.1.1",
    ]
    rows = [
        (i % 3 or None, text, -1) for i, text in enumerate([*redactions, *clean_texts])
    ]
    docs = with_clashing_columns(
        documents(spark, rows + rows[:1], "doc_id long, text string, size int"),
        "spans",
        "value",
    )
    result = redact_personal_data(docs, length_column="size")
    assert result.dtypes == docs.dtypes
    expected = [
        (
            doc_id,
            redactions.get(text, text),
            len(redactions[text]) if text in redactions else -1,
        )
        for doc_id, text, _ in rows
    ]
    assert Counter(collect_tuples(result, "doc_id", "text", "size")) == Counter(
        expected + expected[:1]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_matches_reference_regexes_on_sample_data(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = seed_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in PII_PATTERNS),
            digest,
        )

    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert [
        row[:6] for row in collect_tuples(summarise_personal_data(spark, sample_dir))
    ] == sorted(build_expected_row(*row) for row in rows)
