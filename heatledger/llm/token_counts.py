"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds all vocabulary pieces in a text, ordered by end position. The Viterbi recursion over
them tracks only the best score and its token count, so it needs no lattice, back pointers or token ids.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from heatledger.llm.arrays import lengths_to_offsets
from heatledger.llm.words import iter_text_batches
from heatledger.settings import require

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

_CODE_POINT_ENCODING = "utf-32-le"
_PAIR_BITS = 20
_CHUNK_CACHE_SIZE = 1 << 19
_MAX_CACHED_CHUNK_BYTES = 128


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    require(**{TOKENIZER_DIR_ENV_VAR: directory})
    return os.path.join(directory, filename)


def _to_code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode(_CODE_POINT_ENCODING), dtype=np.uint32)


def _hash_char_pairs(codes: np.ndarray) -> np.ndarray:
    """Compute a short hash of each adjacent character pair. A collision only makes a chunk longer than necessary."""
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) * np.uint32(0x9E3779B1) >> (
        32 - _PAIR_BITS
    )


class UnigramCounter:
    """Counts tokens using the normalisation, vocabulary and scores of a SentencePiece model.

    The best segmentation maximises the sum of scores, in double precision. Ties go to the one whose last piece
    starts earliest. An out-of-vocabulary character counts as one token per UTF-8 byte if the model has byte fallback;
    otherwise a run of such characters counts as one token.
    """

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_unused,
            self._model.is_byte,
        )
        piece_ids = range(self._model.get_piece_size())
        scores = {
            self._model.id_to_piece(piece_id): self._model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._has_bytes = any(map(self._model.is_byte, piece_ids))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._ring = max(map(len, scores)) + 1
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()

        self._is_piece = np.zeros(sys.maxunicode + 1, dtype=bool)
        self._is_piece[list(map(ord, self._characters))] = True
        self._in_a_piece = np.zeros(1 << _PAIR_BITS, dtype=bool)
        pairs = {
            piece[pos : pos + 2] for piece in scores for pos in range(len(piece) - 1)
        }
        self._in_a_piece[_hash_char_pairs(_to_code_points(pairs))[::2]] = True
        self._remembered = lru_cache(_CHUNK_CACHE_SIZE)(self._viterbi)

    def counts(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text.

        If a pair of adjacent characters occurs in no piece, every segmentation has a boundary between them. Texts are
        split there into independent chunks, mostly words, and each distinct chunk is counted once.
        """
        normalised = [self._model.normalize(text) if text else "" for text in texts]
        codes = _to_code_points(normalised)
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        is_boundary = np.ones(len(codes) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._in_a_piece[_hash_char_pairs(codes)]
        if not self._has_bytes:
            is_boundary[1:-1] &= self._is_piece[codes[:-1]] | self._is_piece[codes[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries * codes.itemsize), pa.py_buffer(codes)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        counts = [
            (
                self._remembered
                if len(chunk) <= _MAX_CACHED_CHUNK_BYTES
                else self._viterbi
            )(chunk)
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        cumulative_counts = lengths_to_offsets(
            np.array(counts, dtype=np.int64)[chunks.indices.to_numpy()]
        )
        return np.diff(cumulative_counts[np.searchsorted(boundaries, text_offsets)])

    def _viterbi(self, chunk: bytes) -> int:
        """Count a chunk's tokens. Lookback is bounded by the longest piece, so the state is kept in a ring buffer."""
        text = chunk.decode(_CODE_POINT_ENCODING)
        ring_size = self._ring
        scores = [0.0] * ring_size
        counts = [0] * ring_size
        matches = self._pieces.iter(text)
        sentinel = (-1, (0, 0.0))
        match_end, (length, score) = next(matches, sentinel)
        count, unknown_pos = 0, -2
        for pos, character in enumerate(text):
            best = -math.inf
            # The automaton yields the pieces that end here longest first, so a tie keeps the earlier start.
            while match_end == pos:
                start = (pos + 1 - length) % ring_size
                if scores[start] + score > best:
                    best = scores[start] + score
                    count = counts[start] + 1
                match_end, (length, score) = next(matches, sentinel)
            if (
                character not in self._characters
                and scores[pos % ring_size] + self._unknown_score > best
            ):
                n_tokens = (
                    len(character.encode())
                    if self._has_bytes
                    else int(unknown_pos != pos - 1)
                )
                best = scores[pos % ring_size] + self._unknown_score
                count = counts[pos % ring_size] + n_tokens
                unknown_pos = pos
            scores[(pos + 1) % ring_size], counts[(pos + 1) % ring_size] = best, count
        return count


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each text, excluding BOS and EOS tokens.

    An empty or null text has zero tokens, and special token names are treated as ordinary text. The model is read on
    the driver. It is applied as a unigram model regardless of how it was trained, so counts for a BPE model differ
    from those its merges would produce.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramCounter(model_broadcast.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.counts(batch.to_pylist())
                        for batch in iter_text_batches(texts)
                    ]
                )
            )

    return docs.withColumn("n_tokens", count(make_valid_utf8("text")))
