"""Personal data (PII) detection by bootstrapping from seed entities (based on Snowball, Agichtein and Gravano, 2000).

E-mail addresses, IP addresses, card numbers and phone numbers are matched by regex and serve as seeds. Their context
words are lexical patterns. Patterns and the values they match form a bipartite graph, which is scored iteratively: a
pattern is trusted if most of its distinct values are, and a value gets the highest confidence among its patterns.
For example, ``contact: _`` may match a user name, which adds support for ``login=_``, which matches more values.

All steps are DataFrame operations. Intermediate tables store hashes instead of the raw values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    desc,
    encode,
    explode,
    expr,
    floor,
    forall,
    get,
    greatest,
    inline,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from heatledger.functions.evaluation import evaluate_once, let
from heatledger.llm.rows import restore_columns, row_key, stash_columns
from heatledger.sources.workspace import materialize, new_folder, write_and_measure

SEED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"

# Possessive quantifiers and lookbehinds keep matching linear and stack-safe on long runs without changing the matches.
_SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidate identifiers: six or more characters that include a digit, an at sign or an underscore.
_CANDIDATE_REGEX = r"(?<![A-Za-z0-9@_.+/-])(?=[A-Za-z.+/-]*+[0-9@_])[A-Za-z0-9@][A-Za-z0-9@_.+/-]{4,}[A-Za-z0-9]"
_PREFILTER_REGEX = "[0-9@_]"
_CONTEXT_CHARS = 48
_CONFIDENCE_TYPE = "decimal(7, 6)"
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, confidence double>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    Attributes:
        min_support: Minimum sum of confidences over a pattern's distinct values. A seed counts as 1.
        min_confidence: Minimum pattern confidence, defined as support / (number of distinct values + 1).
        iterations: Maximum number of hops from the seeds to a learned value. Semantic drift grows with each hop.
    """

    min_support: float = 5
    min_confidence: float = 0.6
    iterations: int = 3

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("iterations must be at least 1")


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` column that locates the personal data in each text. A null text gets an empty array.

    A span has a ``kind``, a ``start`` and exclusive ``end`` as zero-based code point offsets, and a ``confidence``.
    Spans are sorted by start, then by kind in ``SEED_KINDS`` order. Seeds are the leftmost non-overlapping regex
    matches that pass validation: IP octets up to 255, 12 to 19 card digits with a valid Luhn checksum, and 9 to 15
    phone digits. Seeds of different kinds may overlap, but a learned ``identifier`` never overlaps a seed. Duplicate
    rows get the same spans and do not increase a pattern's support.
    """
    return restore_columns(
        _with_spans(docs, config),
        docs,
        spans=coalesce("spans", array().cast(_SPANS_SCHEMA)),
    )


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Rows without spans, including those
    with a null text, are unchanged. If given, ``length_column`` is updated to the new length of each redacted text.
    """
    text, spans = col("text"), col("spans")
    df = _with_spans(
        docs,
        config,
        text=text,
        length=col(length_column) if length_column else lit(None),
    )
    df = df.select(
        "*",
        evaluate_once(
            redacted=when(spans.isNull(), text).otherwise(_redact_spans(text, spans))
        ),
    )
    new_length = F.length("redacted").cast(df.schema["length"].dataType)
    length = when(spans.isNull(), col("length")).otherwise(new_length)
    return restore_columns(
        df,
        docs,
        text=col("redacted"),
        **({length_column: length} if length_column else {}),
    )


def learn_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each trusted ``pattern`` (``_`` marks the value) and its ``confidence``, for review before redacting."""
    return _score_graph(_extract_mentions(docs), config)[0]


def _with_spans(
    docs: DataFrame, config: BootstrapConfig, **working_columns: Column
) -> DataFrame:
    mentions = _extract_mentions(docs)
    _, learned = _score_graph(mentions, config)
    seeds = mentions.filter("seed").withColumn("confidence", lit(1.0))
    accepted = seeds.unionByName(mentions.filter("NOT seed").join(learned, "value"))
    kind_rank = array_position(lit([*SEED_KINDS, LEARNED_KIND]), col("kind"))
    span = struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", kind_rank, span)))
    spans = accepted.groupBy("row_key").agg(sorted_spans.span.alias("spans"))
    return stash_columns(docs, row_key=row_key(), **working_columns).join(
        materialize(spans, "spans"), "row_key", "left"
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of a non-negative array in log n passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = substring(digits, -position, 1)
        doubled = translate(digit, "0123456789", "0246813579")
        return acc + when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    checksum = aggregate(sequence(lit(1), F.length(digits)), lit(0), add_digit)
    return when(F.length(digits).between(12, 19), checksum % 10 == 0)


_SEED_VALIDATORS = {
    "ip": lambda value: forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    ),
    "card": lambda value: let(_extract_digits(value), _passes_luhn),
    "phone": lambda value: F.length(_extract_digits(value)).between(9, 15),
}


def _find_matches(text: Column, kind: str, regex: str) -> Column:
    """Return regex matches with their offsets and context. Offsets are derived from the match and gap lengths."""

    def locate_matches(parts: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                (end - F.length(parts.found[i])).alias("start"),
                end.alias("end"),
                parts.found[i].alias("value"),
                F.right(parts.gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(parts.gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        strides = transform(
            parts.found, lambda value, i: F.length(parts.gaps[i]) + F.length(value)
        )
        return transform(
            _prefix_scan(strides, lambda left, right: left + right), build_match
        )

    def with_gaps(values: Column) -> Column:
        return struct(
            values.alias("found"),
            when(size(values) > 0, split(text, regex)).alias("gaps"),
        )

    matches = let(
        let(regexp_extract_all(text, lit(regex), 0), with_gaps), locate_matches
    )
    return (
        F.filter(matches, lambda match: _SEED_VALIDATORS[kind](match.value))
        if kind in _SEED_VALIDATORS
        else matches
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a value's context patterns: the previous word, the previous two, the next word, and one on each side."""
    before, after = (
        regexp_replace(regexp_replace(lower(context), r"\s+", " "), "[0-9]+", "0")
        for context in (before, after)
    )
    prev_word, prev_two_words = (
        regexp_substr(before, lit(rf"(?:\p{{L}}++\P{{L}}*+){{{n_words}}}\z"))
        for n_words in (1, 2)
    )
    next_word = regexp_substr(after, lit(r"^\P{L}*+\p{L}++"))
    slot = lit("_")
    return array_compact(
        array(
            concat(prev_word, slot),
            concat(prev_two_words, slot),
            concat(slot, next_word),
            concat(prev_word, slot, next_word),
        )
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seeds and the candidates that overlap no seed, with offsets, hashed ``value`` and ``patterns``."""
    text = col("text")
    regexes = _SEED_REGEXES | {LEARNED_KIND: _CANDIDATE_REGEX}
    mentions = (
        docs.filter(text.rlike(_PREFILTER_REGEX))
        .select(row_key(), "text")
        .select(
            "row_key",
            inline(
                concat(
                    *(
                        _find_matches(text, kind, regex)
                        for kind, regex in regexes.items()
                    )
                )
            ),
        )
        .withColumns(
            {
                "value": xxhash64("value"),
                "patterns": _context_patterns(col("before"), col("after")),
            }
        )
        .select(
            "row_key",
            "kind",
            "start",
            "end",
            "value",
            "patterns",
            (col("kind") != LEARNED_KIND).alias("seed"),
        )
        .distinct()
    )
    row_window = Window.partitionBy("row_key")
    max_seed_end = F.max(when(col("seed"), col("end"))).over(
        row_window.orderBy("start")
    )
    next_seed_start = F.min(when(col("seed"), col("start"))).over(
        row_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return materialize(
        mentions.withColumn("hidden", overlaps_seed)
        .filter("seed OR NOT hidden")
        .drop("hidden"),
        "mentions",
    )


def _score_graph(
    mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the learned values, each with its ``confidence``.

    Seeds never change, so they are counted once per pattern and only non-seed edges are iterated.
    Confidences are decimals so that their sums do not depend on row order. Join inputs are materialized, which
    lets Spark split the edges of a skewed pattern or value across several tasks.
    """
    spark = mentions.sparkSession
    pairs = mentions.select("value", "seed", explode("patterns").alias("pattern"))
    edges = materialize(
        pairs.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "edges"
    )
    pattern_counts = edges.groupBy("pattern").agg(
        count_if("seed").alias("n_seeds"), count("*").alias("n_values")
    )
    pattern_counts = materialize(
        pattern_counts.filter(col("n_values") >= config.min_support), "patterns"
    )
    candidate_edges = edges.filter("NOT seed")

    pattern_support = pattern_counts.withColumn("support", col("n_seeds"))
    prev_confidence_sum = None
    for _ in range(config.iterations):
        confidence = (col("support") / (col("n_values") + 1)).cast(_CONFIDENCE_TYPE)
        is_trusted = (col("support") >= config.min_support) & (
            confidence >= config.min_confidence
        )
        trusted = materialize(
            pattern_support.filter(is_trusted).select(
                "pattern", confidence.alias("confidence")
            ),
            "trusted",
        )
        value_scores = (
            candidate_edges.join(trusted, "pattern")
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        learned, metrics = write_and_measure(
            value_scores, new_folder(spark, "learned"), known=F.sum("confidence")
        )
        if metrics["known"] == prev_confidence_sum:
            break
        prev_confidence_sum = metrics["known"]
        votes = (
            candidate_edges.join(learned, "value")
            .groupBy("pattern")
            .agg(F.sum("confidence").alias("votes"))
        )
        pattern_support = pattern_counts.join(votes, "pattern", "left").withColumn(
            "support", expr("n_seeds + coalesce(votes, 0)")
        )
    return trusted, learned


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slicing in fixed-width UTF-32 avoids rescanning the text for every span."""

    def redact(state: Column) -> Column:
        def text_before_span(span_index: Column, end: Column) -> Column:
            start = coalesce(get(state.reach, span_index - 1), lit(0))
            segment = substring(state.wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(unhex(lit("0000FEFF")), segment), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            is_disjoint = span.start >= coalesce(get(state.reach, i - 1), lit(0))
            return when(
                is_disjoint,
                concat(
                    text_before_span(i, span.start),
                    lit("["),
                    upper(span.kind),
                    lit("]"),
                ),
            )

        return concat(
            array_join(transform(spans, render_span), ""),
            text_before_span(size(spans), F.length(text)),
        )

    running_max_end = _prefix_scan(spans.end, greatest)
    return let(
        struct(encode(text, "UTF-32").alias("wide"), running_max_end.alias("reach")),
        redact,
    )
