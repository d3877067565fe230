"""Detect benchmark contamination by approximate matching (based on Rasmussen, Stoye and Myers, J. Comput. Biol. 2006).

By the q-gram lemma, a passage of ``n`` characters that occurs with at most ``k`` edits retains at least
``n + 1 - q * (k + 1)`` of its q-grams, and they lie on ``k + 1`` adjacent diagonals of the alignment matrix.
Shared q-grams are therefore counted in overlapping bands of diagonals, and only passages that reach this threshold
in a band are verified by banded alignment. The filter has no false negatives.

The benchmark is broadcast in blocks of bounded size, so the documents are not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from heatledger.llm.arrays import distinct, lengths_to_offsets, ranges, run_start_mask
from heatledger.llm.words import iter_text_batches

_MATCHES_SCHEMA = "array<struct<item_id long, edits long, matched_chars long>>"
_HIT_BATCH_SIZE = 1 << 21
_ALIGNMENT_BATCH_SIZE = 1 << 13
_PREFILTER_BITS = 23


@dataclass(frozen=True)
class EditBudget:
    """Matching thresholds. An item matches if any of its passages occurs in a document within the edit distance limit.

    Both texts are first lowercased, and runs of whitespace are collapsed to a single space. An edit is a
    single-character insertion, deletion or substitution.

    Attributes:
        passage_chars: Passage length. A shorter item must match in full, with proportionally fewer edits allowed.
        edits: Maximum edit distance for a full-length passage.
        min_chars: Minimum item length. Shorter items are ignored because they would match by chance.
        gram_chars: The q-gram length used by the filter. Affects performance only, not results.
    """

    passage_chars: int = 80
    edits: int = 6
    min_chars: int = 30
    gram_chars: int = 10

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if (
            self.edits < 0
            or self.gram_chars < 1
            or not len(lengths)
            or self.shared_grams(lengths).min() < 1
        ):
            raise ValueError(
                "every passage from min_chars to passage_chars must keep a q-gram despite the edits"
            )

    def allowed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length."""
        return lengths * self.edits // self.passage_chars

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on the number of shared q-grams for each passage length."""
        return lengths + 1 - self.gram_chars * (self.allowed(lengths) + 1)


def find_benchmark_matches(
    text: Column,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_chars: int = 2 << 20,
) -> Column:
    """Return the benchmark items with a matching passage in ``text``, as a sorted array of structs.

    Each struct contains ``item_id``, ``edits`` (the minimum edit distance over matching passages) and
    ``matched_chars`` (the number of item characters those passages cover). Null and empty texts on either side never
    match. Duplicate benchmark rows count once; distinct items with the same ID or a null ID are reported separately.

    Args:
        benchmark: Benchmark items, with an integer ``item_id`` column and a ``text`` column.
        block_chars: Approximate size of each block of items to broadcast and index. A task holds one index at a time.
    """
    blocks = _broadcast_blocks(benchmark, block_chars)

    @arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexed_block, index = None, None
        for texts in batches:
            matches_by_row = [[] for _ in range(len(texts))]
            for block in blocks:
                if block is not indexed_block:
                    indexed_block, index = block, BenchmarkIndex(block.value, budget)
                results = (
                    block_matches
                    for batch in iter_text_batches(texts)
                    for block_matches in index.search(batch.to_pylist())
                )
                for matches, block_matches in zip(matches_by_row, results):
                    matches += block_matches
            fields = dict.fromkeys(("item_id", "edits", "matched_chars"), pa.int64())
            yield pa.array(matches_by_row, pa.list_(pa.struct(fields)))

    return sort_array(search(make_valid_utf8(text)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Add ``matches`` from :func:`find_benchmark_matches` and a ``contaminated`` flag for rows with any match."""
    with_matches = docs.withColumn(
        "matches", find_benchmark_matches(col("text"), benchmark, budget)
    )
    return with_matches.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Drop rows whose text matches a benchmark passage, leaving the remaining rows unchanged."""
    return docs.filter(
        size(find_benchmark_matches(col("text"), benchmark, budget)) == 0
    )


def _broadcast_blocks(benchmark: DataFrame, block_chars: int) -> list[Broadcast]:
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    items = items.filter(F.length("text") > 0).distinct()
    n_blocks = math.ceil(
        (items.select(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    return [
        broadcast([tuple(item) for item in items.filter(block_id == i).collect()])
        for i in range(n_blocks)
    ]


def _normalise_text(text: str) -> str:
    return " ".join(text.lower().split())


def _to_code_points(
    texts: Sequence[str], padding: str
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts with padding around each, and return the code points and each text's start offset."""
    code_points = np.frombuffer(
        padding.join(["", *texts, ""]).encode("utf-32-le"), dtype=np.uint32
    )
    return code_points, lengths_to_offsets(
        [len(text) + len(padding) for text in texts]
    )[:-1] + len(padding)


def _hash_qgrams(code_points: np.ndarray, gram_chars: int) -> np.ndarray:
    """Compute a 32-bit hash of each q-gram. Collisions only add false positives, which alignment rejects."""
    count = max(len(code_points) - gram_chars + 1, 0)
    hashes = np.zeros(count, dtype=np.uint32)
    for i in range(gram_chars):
        hashes += code_points[i : i + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


class BenchmarkIndex:
    """A q-gram index over a block of benchmark items. A *block offset* is a position in the concatenated items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], budget: EditBudget
    ) -> None:
        normalised = ((item_id, _normalise_text(text)) for item_id, text in items)
        valid_items = [
            (item_id, text)
            for item_id, text in normalised
            if len(text) >= budget.min_chars
        ]
        self._budget = budget
        self._ids = [item_id for item_id, _ in valid_items]
        # Pad items with tabs and documents with newlines. Normalised text contains neither, so padding never matches.
        self._codes, self._starts = _to_code_points(
            [text for _, text in valid_items], "\t"
        )
        self._lengths = np.array([len(text) for _, text in valid_items], dtype=np.int64)
        self._passage_lengths = np.minimum(self._lengths, budget.passage_chars)

        block_offsets = ranges(self._starts, self._lengths - budget.gram_chars + 1)
        hashes = _hash_qgrams(self._codes, budget.gram_chars)[block_offsets]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = block_offsets[order]
        self._screen = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
        self._screen[hashes >> (32 - _PREFILTER_BITS)] = True
        # Bands start at every multiple of this step and span two steps, so any k + 1 adjacent diagonals fit in one.
        self._band_step = max(budget.edits, 1)

    def search(self, texts: Sequence[str]) -> list[list[tuple[int | None, int, int]]]:
        """Return a list of ``(item_id, edits, matched_chars)`` matches for each text."""
        margin = 4 * self._band_step + self._budget.gram_chars
        code_points, text_starts = _to_code_points(
            [_normalise_text(text) for text in texts], "\n" * (2 * margin)
        )
        passages = defaultdict(list)
        for diagonals, block_offsets in self._candidates(code_points):
            items = self._item_at(block_offsets)
            lengths = self._passage_lengths[items]
            edits = self._align(code_points, diagonals, block_offsets, lengths)
            rows = (
                np.searchsorted(
                    text_starts - margin,
                    diagonals + block_offsets + lengths // 2,
                    side="right",
                )
                - 1
            )
            match_indices = np.flatnonzero(edits <= self._budget.allowed(lengths))
            for run in np.split(
                match_indices,
                np.flatnonzero(
                    run_start_mask(rows[match_indices], items[match_indices])
                ),
            )[1:]:
                passages[rows[run[0]], items[run[0]]].append(
                    (block_offsets[run], edits[run].min())
                )

        matches = [[] for _ in texts]
        for (row, item), runs in passages.items():
            length = self._passage_lengths[item]
            gaps = np.diff(
                distinct(np.concatenate([block_offsets for block_offsets, _ in runs]))
            )
            matched_chars = length + np.minimum(gaps, length).sum()
            matches[row].append(
                (
                    self._ids[item],
                    int(min(edits for _, edits in runs)),
                    int(matched_chars),
                )
            )
        return matches

    def _item_at(self, block_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, block_offsets, side="right") - 1

    def _candidates(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of passages that pass the filter, as their bands' first diagonals and their block offsets."""
        hashes = _hash_qgrams(code_points, self._budget.gram_chars)
        positions = np.flatnonzero(self._screen[hashes >> (32 - _PREFILTER_BITS)])
        first_hits = np.searchsorted(self._hashes, hashes[positions])
        hit_counts = (
            np.searchsorted(self._hashes, hashes[positions], side="right") - first_hits
        )

        # Repetitive text can produce very many hits, so process them in batches that overlap by a full match length.
        hit_offsets = lengths_to_offsets(hit_counts)
        start = 0
        overlap = self._budget.passage_chars + self._budget.edits
        while start < len(positions):
            stop = min(
                max(
                    np.searchsorted(hit_offsets, hit_offsets[start] + _HIT_BATCH_SIZE),
                    start + overlap,
                ),
                len(positions),
            )
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + overlap)
            )
            block_offsets = self._places[ranges(first_hits[batch], hit_counts[batch])]
            diagonals, starts = self._filter(
                np.repeat(positions[batch], hit_counts[batch]) - block_offsets,
                block_offsets,
            )
            for i in range(0, len(starts), _ALIGNMENT_BATCH_SIZE):
                yield diagonals[i : i + _ALIGNMENT_BATCH_SIZE], starts[
                    i : i + _ALIGNMENT_BATCH_SIZE
                ]
            start = stop

    def _filter(
        self, diagonals: np.ndarray, block_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count hits per band and keep the passages that reach the q-gram threshold within a single band."""
        block_size = len(self._codes)
        keys = diagonals // self._band_step * block_size + block_offsets
        bands, block_offsets = np.divmod(
            distinct(np.concatenate([keys, keys - block_size])), block_size
        )
        items = self._item_at(block_offsets)
        lengths = self._passage_lengths[items]

        # Check each passage at its first hit: it must start after the previous hit and cover the last required hit.
        last_required = (
            np.arange(len(block_offsets)) + self._budget.shared_grams(lengths) - 1
        )
        last_hit = np.minimum(last_required, len(block_offsets) - 1)
        meets_threshold = (
            (last_required == last_hit)
            & (bands[last_hit] == bands)
            & (items[last_hit] == items)
        )
        after_previous_hit = np.where(
            run_start_mask(bands, items),
            self._starts[items],
            np.roll(block_offsets, 1) + 1,
        )
        min_starts = np.maximum(
            block_offsets[last_hit] + self._budget.gram_chars - lengths,
            after_previous_hit,
        )
        max_starts = np.minimum(
            block_offsets, self._starts[items] + self._lengths[items] - lengths
        )
        counts = np.where(
            meets_threshold, np.maximum(max_starts - min_starts + 1, 0), 0
        )
        return np.repeat(bands * self._band_step, counts), ranges(min_starts, counts)

    def _align(
        self,
        code_points: np.ndarray,
        diagonals: np.ndarray,
        block_offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute each passage's minimum edit distance to any substring within its band, widened by the edit budget.

        The alignments are vectorised and advance one passage character at a time. Each row of ``costs`` is a diagonal.
        """
        max_edits = self._budget.edits
        max_length = lengths.max()
        band_width = 2 * (self._band_step + max_edits)
        text = code_points.take(
            np.arange(max_length + band_width)[:, None]
            + (block_offsets + diagonals - max_edits),
            mode="clip",
        )
        passage = self._codes.take(
            np.arange(max_length)[:, None] + block_offsets, mode="clip"
        )
        costs = np.zeros(
            (band_width, len(block_offsets)),
            dtype=np.min_scalar_type(max_length + band_width),
        )
        edits = np.empty(len(block_offsets), dtype=np.int64)
        for i in range(max_length):
            deletion_costs = costs[1:] + 1
            costs += text[i : i + band_width] != passage[i]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for gap in (1 << bit for bit in range(max_edits.bit_length())):
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            if (is_complete := lengths == i + 1).any():
                edits[is_complete] = costs.min(axis=0)[is_complete]
        return edits
