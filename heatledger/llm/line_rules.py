"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text as a result.

All logic uses per-row column expressions, so it needs no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    greatest,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from heatledger.functions.evaluation import evaluate_once, let
from heatledger.llm.rows import restore_columns, stash_columns
from heatledger.llm.words import SPACE, WORD, split_words

# Common link and button labels on web pages, and phrases from legal and technical notices.
NAVIGATION_LABELS = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOLS = "#*$%&|<>"
_EMPHASIS_CHARS = "!?#*$%&|<>"
_MENU_SEPARATORS = "|>»·•"
_LABEL_TRIM_CHARS = " \t\r.…:[]<>«»‹›←→"
_SENTENCE_END = "[.!?…。！？][\"'”’»)\\]]*+"


@dataclass(frozen=True)
class LineRules:
    """Quality filter settings for lines and documents.

    Attributes:
        stray_words: Maximum number of trailing words, such as a footnote marker or link, after a line's last sentence.
        loud_share: A line with four or more of ``!?#*$%&|<>`` fails if they exceed this fraction of its characters.
        menu_item_chars: Maximum average item length for a line of three or more delimited items to count as a menu.
        notice_chars: Maximum length at which a line with a boilerplate phrase fails. Longer lines count as prose.
        max_lost_share: Maximum fraction of a document's characters, excluding newlines, allowed in failed lines.
        min_words: Minimum word count for a document, regardless of which lines pass.
        max_repeat_percent: Maximum percentage of a document's words allowed in repeated word trigrams.
        navigation_labels: Lowercase labels that mark a line as navigation when they make up the whole line.
        boilerplate_phrases: Lowercase phrases that mark a short line as boilerplate.
    """

    stray_words: int = 3
    loud_share: float = 0.12
    menu_item_chars: int = 30
    notice_chars: int = 200
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def failure(self, line: Column) -> Column:
        """Return the name of the first rule a lowercased line violates, or null if it passes. Blank lines pass."""
        length = F.length(line)
        n_separators = _count_chars(line, _MENU_SEPARATORS)
        is_menu = n_separators >= greatest(lit(2), length / self.menu_item_chars - 1)
        is_label = (length <= self.menu_item_chars) & btrim(
            line, lit(_LABEL_TRIM_CHARS)
        ).isin(*self.navigation_labels)
        has_boilerplate = reduce(
            or_, map(line.contains, self.boilerplate_phrases), lit(False)
        )
        has_excess_emphasis = _count_chars(line, _EMPHASIS_CHARS) > greatest(
            lit(3), length * self.loud_share
        )
        has_terminal_punctuation = line.endswith(".") | line.rlike(
            rf"{_SENTENCE_END}(?:{SPACE}++{WORD}+){{0,{self.stray_words}}}+{SPACE}*+\z"
        )
        return (
            when(~line.rlike(WORD), lit(None))
            .when(is_menu | is_label, "navigation")
            .when((length <= self.notice_chars) & has_boilerplate, "boilerplate")
            .when(~has_terminal_punctuation | has_excess_emphasis, "punctuation")
        )


def _count_chars(text: Column, characters: str) -> Column:
    """Count occurrences of the given characters.

    Removing runs of all other characters takes one regex match on clean text, whereas counting directly would
    attempt a match at every position.
    """
    return F.length(regexp_replace(text, f"[^{characters}]+", ""))


def _total_length(strings: Column) -> Column:
    return F.length(array_join(strings, "")).cast("long")


def _array_size(items: Column) -> Column:
    return size(items).cast("long")


def _window_keys(words: Column) -> Column:
    """Return a key for each word trigram, with its hash in the upper 32 bits and its position in the lower 32."""
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return transform(
        first_words,
        lambda word, pos: shiftleft(xxhash64(word, words[pos + 1], words[pos + 2]), 32)
        + pos,
    )


def _find_adjacent_duplicates(
    sorted_items: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of each adjacent pair in a sorted array that satisfies ``is_equal``."""
    indices = when(
        size(sorted_items) > 1, sequence(lit(1), size(sorted_items) - 1)
    ).otherwise(array())
    duplicate_indices = F.filter(
        indices, lambda i: is_equal(element_at(sorted_items, i), sorted_items[i])
    )
    return flatten(
        transform(
            duplicate_indices,
            lambda i: array(element_at(sorted_items, i), sorted_items[i]),
        )
    )


def _count_repeated_words(words: Column, sorted_keys: Column) -> Column:
    """Count the words covered by repeated trigrams. Only trigrams with a duplicate hash are compared as text."""

    def get_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    candidate_keys = array_distinct(
        _find_adjacent_duplicates(
            sorted_keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
        )
    )
    trigrams = sort_array(transform(candidate_keys, get_trigram))
    duplicates = let(
        trigrams,
        lambda items: _find_adjacent_duplicates(items, lambda a, b: a.words == b.words),
    )
    covered_positions = transform(
        array_distinct(duplicates.at), lambda pos: array(pos, pos + 1, pos + 2)
    )
    return _array_size(array_distinct(flatten(covered_positions)))


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove lines that fail the quality rules and flag whether each document should be kept.

    Each row is evaluated independently on its text. Empty or null text has zero counts and is not kept.

    Returns:
        All input rows and columns, plus:

        - ``clean_text``: the lines that pass;
        - ``failed_lines``: the zero-based ``line`` number and violated ``rule`` of each removed line;
        - ``lost_share``: the fraction of characters removed, excluding newlines;
        - metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols`` (count of ``#*$%&|<>``),
          ``n_dup_lines`` (lines with a word that duplicate an earlier line) and ``n_repeat_words`` (words in
          repeated trigrams);
        - ``base_failed``: whether the document is too short or too repetitive;
        - ``kept``: whether ``base_failed`` is false and ``lost_share`` is within the limit.
    """
    text = col("text")
    lines = col("lines")
    words = col("words")
    tokenised = stash_columns(docs, text=coalesce(text, lit(""))).select(
        "*",
        evaluate_once(
            lines=split(text, "\n"),
            words=split_words(text),
            n_symbols=_count_chars(text, _SYMBOLS),
        ),
    )
    with_failures = tokenised.select(
        "*",
        evaluate_once(
            n_words=_array_size(words),
            word_chars=_total_length(words),
            window_keys=_window_keys(words),
            worded=F.filter(lines, lambda line: line.rlike(WORD)),
            failures=transform(
                transform(lines, lambda line: lower(line)), rules.failure
            ),
        ),
    )
    passed_lines = F.filter(lines, lambda _, i: col("failures")[i].isNull())
    failed_lines = F.filter(lines, lambda _, i: col("failures")[i].isNotNull())
    with_metrics = with_failures.select(
        "*", evaluate_once(sorted_keys=sort_array("window_keys"))
    ).select(
        "*",
        evaluate_once(
            n_repeat_words=_count_repeated_words(words, col("sorted_keys")),
            lost_share=_total_length(failed_lines)
            / greatest(_total_length(lines), lit(1)),
        ),
    )
    indexed_failures = transform(
        "failures", lambda rule, i: struct(i.alias("line"), rule.alias("rule"))
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return restore_columns(
        with_metrics,
        docs,
        clean_text=array_join(passed_lines, "\n"),
        failed_lines=F.filter(
            indexed_failures, lambda failure: failure.rule.isNotNull()
        ),
        lost_share=col("lost_share"),
        n_words=n_words,
        word_chars=col("word_chars"),
        n_symbols=col("n_symbols").cast("long"),
        n_dup_lines=_array_size(col("worded")) - _array_size(array_distinct("worded")),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (col("lost_share") <= rules.max_lost_share),
    )
