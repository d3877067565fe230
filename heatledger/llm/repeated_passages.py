"""Cross-document passage deduplication using Aho-Corasick automata built from the repeated passages.

1. Represent each window of words by its *anchor* (a minimizer), the minimum hash of its half-length n-grams. Adjacent
   windows usually share an anchor, so shuffling anchors moves about a fifth as much data as shuffling windows.
2. Fingerprint only the windows with a recurring anchor, to identify duplicates and their first occurrences.
3. Merge consecutive duplicate windows into passages and extract them from the documents where they first occur.
4. In each shard, compile the passages found in that shard into automata and scan all of its documents. A document
   is matched only against its own shard's passages, so the work stays linear in the corpus size.

A shard emits each window for only one of the documents that contain it, which prevents task skew from duplicates and
boilerplate. Fingerprints only generate candidates; a word is removed only after an exact match on the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heatledger.llm.arrays import (
    iter_batch_slices,
    distinct,
    find,
    lengths_to_offsets,
    run_start_mask,
)
from heatledger.llm.shards import (
    SHARD_BYTES,
    Shards,
    assign_buckets,
    pack,
    pack_schema,
    apply_per_recipient,
    unpack,
)
from heatledger.llm.words import Words, hash_ngrams

# An automaton uses about 70 bytes of memory per passage byte. It is freed recursively, with one stack frame per byte
# of a passage, so only the prefix of a very long passage is indexed; the rest is compared wherever the prefix matches.
_AUTOMATON_BYTES = 2 << 20
_HEAD_BYTES = 2 << 10
_MATCH_BATCH_SIZE = 1 << 16

_ANCHORS_SCHEMA = pack_schema(anchor="long")
_FINGERPRINTS_SCHEMA = pack_schema(fingerprint="long", doc_id="long", position="int")
_ORIGINS_SCHEMA = pack_schema(position="int", origin_shard="int", origin="int")
_REQUESTS_SCHEMA = "shard int, origin_shard int, origin int, n_words int"
_PASSAGES_SCHEMA = (
    "origin_shard int, origin int, n_words int, first_id long, passage binary"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Windows are compared on the original text, ignoring whitespace differences between words. Repeats within a single
    document are kept. Rows with the same id are not deduplicated against each other, and null ids sort last. Other
    columns are ignored.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (zero-based, end-exclusive word
        ranges) and ``kept_text``, which preserves the layout of the remaining text. A null text stays null.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    shards = Shards.of(docs, shard_bytes)
    anchors = shards.apply(
        partial(_emit_anchors, window, shards.buckets), _ANCHORS_SCHEMA
    )
    shared_anchors = apply_per_recipient(anchors, _find_shared_anchors, _ANCHORS_SCHEMA)
    fingerprints = shards.apply_with(
        shared_anchors,
        partial(_emit_window_fingerprints, window, shards.buckets),
        _FINGERPRINTS_SCHEMA,
    )
    origins = apply_per_recipient(
        fingerprints, _find_duplicate_windows, _ORIGINS_SCHEMA
    )
    requests = apply_per_recipient(
        origins, partial(_request_passages, window), _REQUESTS_SCHEMA
    )

    # Extract each passage once and fan it out with a join, which Spark can split across tasks for hot keys.
    distinct_requests = requests.selectExpr(
        "origin_shard AS recipient", "origin", "n_words"
    ).distinct()
    passages = shards.apply_with(
        distinct_requests, _extract_requested_passages, _PASSAGES_SCHEMA
    )
    shard_passages = requests.join(
        passages.hint("merge"), ["origin_shard", "origin", "n_words"]
    )
    shard_passages = shard_passages.selectExpr(
        "shard AS recipient", "n_words", "first_id", "passage"
    )
    return shards.apply_with(
        shard_passages, partial(_remove_occurrences, window), _RESULT_SCHEMA
    )


def _ids_by_position(docs: pa.Table, words: Words) -> np.ndarray:
    return np.repeat(
        docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), words.counts
    )


def _compute_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of the window at each position. An anchor depends only on the words in its window."""
    ngram_size = (window + 1) // 2
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    min_hashes = ngram_hashes[: max(len(hashes) - window + 1, 0)].copy()
    for offset in range(1, window - ngram_size + 1):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    # Minimum hashes are biased towards small values, so rehash them to distribute evenly across buckets.
    return hash_ngrams(min_hashes, 1).view(np.int64)


def _first_occurrence_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Return, for each entry, the index of the first entry with the same fingerprint."""
    order = np.argsort(fingerprints)
    is_run_start = run_start_mask(fingerprints[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.minimum.reduceat(order, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    return first_indices


def _emit_anchors(window: int, buckets: int, shard: int, docs: pa.Table) -> pa.Table:
    words = Words.of(docs["text"])
    anchors = _compute_anchors(words.hashes(), window)[words.window_starts(window)]
    anchors = distinct(anchors[run_start_mask(anchors)])
    return pack(shard, assign_buckets(anchors, buckets), anchor=anchors)


def _find_shared_anchors(bucket: int, packs: pa.Table) -> pa.Table:
    """Return, for each shard, its anchors that also occur in another shard."""
    shards, anchors = unpack(packs, "anchor")
    first_indices = _first_occurrence_indices(anchors)
    is_shared = np.bincount(first_indices)[first_indices] > 1
    return pack(bucket, shards[is_shared], anchor=anchors[is_shared])


def _emit_window_fingerprints(
    window: int, buckets: int, shard: int, docs: pa.Table, recurring: pa.Table
) -> pa.Table:
    """Fingerprint windows with a recurring anchor, emitting each only for the shard's first document containing it."""
    words = Words.of(docs["text"])
    hashes = words.hashes()
    positions = words.window_starts(window)
    positions = positions[
        find(
            np.sort(unpack(recurring, "anchor")[1]),
            _compute_anchors(hashes, window)[positions],
        )
        >= 0
    ]
    fingerprints = hash_ngrams(hashes, window).view(np.int64)[positions]
    ids = _ids_by_position(docs, words)[positions]
    in_first_doc = ids == ids[_first_occurrence_indices(fingerprints)]
    fields = {
        "fingerprint": fingerprints[in_first_doc],
        "doc_id": ids[in_first_doc],
        "position": positions[in_first_doc].astype(np.int32),
    }
    return pack(shard, assign_buckets(fingerprints[in_first_doc], buckets), **fields)


def _find_duplicate_windows(bucket: int, packs: pa.Table) -> pa.Table:
    """Return, for each shard, its windows that occur in an earlier document and where they first occur."""
    occurrences = unpack(packs, "fingerprint", "doc_id", "position")
    order = np.lexsort((occurrences[3], occurrences[0], occurrences[2]))
    shards, fingerprints, ids, positions = (field[order] for field in occurrences)
    first_indices = _first_occurrence_indices(fingerprints)
    is_duplicate = ids > ids[first_indices]
    origins = first_indices[is_duplicate]
    fields = {
        "position": positions[is_duplicate],
        "origin_shard": shards[origins],
        "origin": positions[origins],
    }
    return pack(bucket, shards[is_duplicate], **fields)


def _merge_consecutive_windows(
    window: int, positions: np.ndarray, origin_shards: np.ndarray, origins: np.ndarray
) -> np.ndarray:
    """Merge windows that are consecutive both in this shard and at their origin. ``positions`` must be sorted.

    Returns:
        The distinct passages as three arrays: origin shard, origin position and word count.
    """
    # Only one-word windows can be consecutive across a document boundary, so they are never merged.
    steps = np.arange(len(positions)) * (window > 1)
    starts = np.flatnonzero(
        run_start_mask(positions - steps, origin_shards, origins - steps)
    )
    lengths = np.diff(starts, append=len(positions)) + window - 1
    return np.unique(
        np.stack([origin_shards[starts], origins[starts], lengths]).astype(np.int32),
        axis=1,
    )


def _request_passages(window: int, shard: int, packs: pa.Table) -> pa.Table:
    _, positions, origin_shards, origins = unpack(
        packs, "position", "origin_shard", "origin"
    )
    order = np.argsort(positions)
    origin_shards, origins, lengths = _merge_consecutive_windows(
        window, positions[order], origin_shards[order], origins[order]
    )
    shards = np.full(len(origins), shard, dtype=np.int32)
    return pa.table(
        {
            "shard": shards,
            "origin_shard": origin_shards,
            "origin": origins,
            "n_words": lengths,
        }
    )


def _extract_passages(
    words: Words, ids: np.ndarray, origins: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    texts = words.joined(origins, lengths).cast(pa.binary())
    return pa.table({"n_words": lengths, "first_id": ids[origins], "passage": texts})


def _extract_requested_passages(
    shard: int, docs: pa.Table, wanted: pa.Table
) -> pa.Table:
    words = Words.of(docs["text"])
    passages = _extract_passages(
        words,
        _ids_by_position(docs, words),
        wanted["origin"].to_numpy(),
        wanted["n_words"].to_numpy(),
    )
    return passages.add_column(0, "origin_shard", wanted["recipient"]).add_column(
        1, "origin", wanted["origin"]
    )


def _find_local_repeats(window: int, words: Words, ids: np.ndarray) -> pa.Table:
    """Find passages repeated across documents within one shard, which requires no shuffle."""
    positions = words.window_starts(window)
    origins = positions[
        _first_occurrence_indices(hash_ngrams(words.hashes(), window)[positions])
    ]
    is_duplicate = ids[positions] > ids[origins]
    _, origins, lengths = _merge_consecutive_windows(
        window,
        positions[is_duplicate],
        np.zeros(is_duplicate.sum(), dtype=np.int32),
        origins[is_duplicate],
    )
    return _extract_passages(words, ids, origins, lengths)


def _iter_occurrences(
    words: Words, passages: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all passage occurrences in batches of (start word positions, passage indices).

    Text is decoded as Latin-1 so that each byte is one character. Spaces around every word align matches to word
    boundaries, and a newline after each document prevents matches from spanning documents.
    """
    has_words = words.counts > 0
    texts = words.joined(words.offsets[:-1][has_words], words.counts[has_words])
    shard_text = b"".join(b" " + text + b" \n" for text in texts.to_pylist()).decode(
        "latin-1"
    )
    text_indices = np.repeat(np.arange(len(texts)), words.counts[has_words])
    strides = pc.binary_length(words.values).to_numpy() + 1
    leading_space_offsets = lengths_to_offsets(strides)[:-1] + 2 * text_indices

    patterns = [f" {passage.decode('latin-1')} " for passage in passages.to_pylist()]
    for batch_slice in iter_batch_slices(
        np.minimum(pc.binary_length(passages).to_numpy(), _HEAD_BYTES), _AUTOMATON_BYTES
    ):
        indices_by_prefix = defaultdict(list)
        for i in range(batch_slice.start, batch_slice.stop):
            indices_by_prefix[patterns[i][:_HEAD_BYTES]].append(i)
        automaton = ahocorasick.Automaton()
        for prefix, indices in indices_by_prefix.items():
            automaton.add_word(prefix, (len(prefix) - 1, indices))
        automaton.make_automaton()
        prefix_matches = (
            (end - end_offset, i)
            for end, (end_offset, indices) in automaton.iter(shard_text)
            for i in indices
        )
        matches = (
            (start, i)
            for start, i in prefix_matches
            if shard_text.startswith(patterns[i], start)
        )
        for batch in batched(matches, _MATCH_BATCH_SIZE):
            starts, passage_indices = np.array(batch).T
            yield np.searchsorted(leading_space_offsets, starts), passage_indices


def _remove_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove the given word ranges and their trailing whitespace from a text."""
    codes = np.frombuffer(text, dtype=np.uint8)
    in_word = (codes != 32) & ((codes < 9) | (codes > 13))
    word_starts = np.append(
        np.flatnonzero(in_word & run_start_mask(in_word)), len(text)
    )
    boundaries = [0, *word_starts[spans.ravel()].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in batched(boundaries, 2))


def _remove_occurrences(
    window: int, shard: int, docs: pa.Table, dealt: pa.Table
) -> pa.Table:
    words = Words.of(docs["text"])
    ids = _ids_by_position(docs, words)
    passages = pa.concat_tables(
        [_find_local_repeats(window, words, ids), dealt.drop_columns("recipient")]
    )
    passages = passages.group_by(["passage", "n_words"], use_threads=False).aggregate(
        [("first_id", "min")]
    )
    lengths = passages["n_words"].to_numpy()
    first_ids = passages["first_id_min"].to_numpy()

    coverage_deltas = np.zeros(len(ids) + 1, dtype=np.int64)
    for starts, passage_indices in _iter_occurrences(words, passages["passage"]):
        is_duplicate = ids[starts] > first_ids[passage_indices]
        np.add.at(coverage_deltas, starts[is_duplicate], 1)
        np.add.at(
            coverage_deltas, (starts + lengths[passage_indices])[is_duplicate], -1
        )
    removal_mask = np.cumsum(coverage_deltas[:-1]) > 0

    n_removed = np.diff(lengths_to_offsets(removal_mask)[words.offsets])
    texts = docs["text"].cast(pa.binary()).to_pylist()
    removed = [[] for _ in n_removed]
    for row in np.flatnonzero(n_removed):
        doc_mask = removal_mask[words.offsets[row] : words.offsets[row + 1]]
        spans = np.flatnonzero(np.diff(doc_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        texts[row], removed[row] = _remove_spans(texts[row], spans), [
            tuple(span) for span in spans.tolist()
        ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": pa.array(
                removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
            "kept_text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )
