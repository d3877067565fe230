from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models, normalizers

from heatledger.llm.queries import TOKENIZER, compute_token_counts
from heatledger.llm.token_counts import (
    UnigramCounter,
    count_tokens,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.rows import collect_tuples


@pytest.fixture(scope="module")
def full_count():
    """Return a reference counter that tokenises the full text with a Hugging Face unigram model of the same vocabulary."""
    pieces = ModelProto.FromString(
        Path(resolve_tokenizer_path(TOKENIZER)).read_bytes()
    ).pieces
    vocabulary = [
        (piece.piece, piece.score) for piece in pieces if piece.type != piece.CONTROL
    ]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return lambda text: len(tokenizer.encode(text or "").ids)


def test_counts_match_reference_tokenizer_on_edge_cases(spark, full_count):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 41,
        "a" + " " * 19 + "b  ",
        "<s> x </s>",
        "\n\nx\n y\n",
        "𒀀𒀁 ▁▁ 梦",
        "ab" * 40,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "two words")]
    result_df = count_tokens(
        with_clashing_columns(documents(spark, rows), "n_tokens"),
        resolve_tokenizer_path(TOKENIZER),
    )
    assert Counter(collect_tuples(result_df, "doc_id", "n_tokens")) == Counter(
        (doc_id, full_count(text)) for doc_id, text in rows
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    scores=st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.integers(-4, -1),
        min_size=1,
        max_size=14,
    ),
    texts=st.lists(st.text("aaabb c\né", max_size=24), min_size=8, max_size=8),
    has_bytes=st.booleans(),
)
def test_ties_and_unknown_characters_match_sentencepiece(scores, texts, has_bytes):
    # Use a synthetic vocabulary with few distinct scores so that most texts have several optimal segmentations.
    model = ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        has_bytes,
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for byte in range(256 * has_bytes):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=ModelProto.SentencePiece.BYTE)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )
    counter = UnigramCounter(model.SerializeToString())
    assert counter.counts(texts).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(TOKENIZER)).collect()
        == []
    )


def test_query_matches_reference_tokenizer_on_sample_data(
    spark, sample_dir, full_count
):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_tuples(compute_token_counts(spark, sample_dir)) == sorted(
        (doc_id, full_count(text)) for doc_id, text in rows
    )
