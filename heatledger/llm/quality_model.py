"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, ICML 2018).

Labels apply to whole documents, but low-quality content may be confined to a small part of one. Each document is
therefore modelled as a bag of passages. Every passage is encoded, gated attention learns from the document labels
which passages matter, and the attention-weighted mean of the encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from heatledger.llm.arrays import distinct, lengths_to_offsets, ranges
from heatledger.llm.words import Words, iter_text_batches

_BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, *punctuation)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 32
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 3

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Attributes:
        max_documents: Maximum number of labelled ids, sampled by hash, for training on the submitting machine.
        max_bytes: Maximum total size of the sampled texts. Documents are never truncated to fit.
        passage_words: Maximum number of words per passage. Texts are split into evenly sized passages.
    """

    max_documents: int = 8000
    max_bytes: int = 32 << 20
    passage_words: int = 64
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    bags_per_step: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class Bags:
    """A batch of documents, stored as concatenated passage features and the passage count of each document."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, passage_words: int) -> Bags:
        """Extract passage features: histograms of character classes, word lengths and word hashes, plus repetition.

        A text without words produces one empty passage.
        """
        words = Words.of(texts)
        sizes = np.maximum(-(-words.counts // passage_words), 1)
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        passage_positions = ranges(np.zeros_like(sizes), sizes)
        n_words = (words.counts[doc_indices] + passage_positions) // sizes[doc_indices]
        passage_indices = np.repeat(np.arange(len(doc_indices)), n_words)

        def compute_frequencies(
            row_indices: np.ndarray, bins: np.ndarray, n_bins: int
        ) -> np.ndarray:
            counts = np.bincount(
                row_indices * n_bins + bins, minlength=len(doc_indices) * n_bins
            ).reshape(-1, n_bins)
            return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        lengths = pc.binary_length(words.values).to_numpy()
        word_bytes = np.frombuffer(words.values.buffers()[2] or b"", np.uint8)[
            : lengths.sum()
        ]
        hashes = (words.hashes() >> np.uint64(32)).astype(np.int64)
        repeats_previous = np.diff(hashes + (passage_indices << 32), prepend=-1) == 0
        n_distinct = np.bincount(
            distinct(hashes + (passage_indices << 32)) >> 32, minlength=len(doc_indices)
        )
        columns = [
            compute_frequencies(
                np.repeat(passage_indices, lengths),
                _BYTE_TO_CLASS[word_bytes],
                len(_BYTE_CLASSES) + 1,
            ),
            compute_frequencies(
                passage_indices, np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            ),
            compute_frequencies(passage_indices, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
            compute_frequencies(passage_indices, repeats_previous, 2)[:, 1],
            (n_words - n_distinct) / np.maximum(n_words, 1),
            n_words / passage_words,
        ]
        return cls(np.sqrt(np.column_stack(columns)).astype(np.float32), sizes)

    def take(self, indices: np.ndarray) -> Bags:
        return Bags(
            self.features[
                ranges(lengths_to_offsets(self.sizes)[indices], self.sizes[indices])
            ],
            self.sizes[indices],
        )

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-passage values by document."""
        return operation.reduceat(values, lengths_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for all of its passages."""
        return np.repeat(values, self.sizes, axis=0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class AttentionPass:
    """A forward pass over a batch of bags, with per-document ``scores`` and per-passage ``attention``."""

    def __init__(self, weights: Weights, bags: Bags) -> None:
        self._weights, self._bags = weights, bags
        self._encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        attention_logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            attention_logits - bags.spread(bags.reduce(np.maximum, attention_logits))
        )
        self.attention = exp_logits / bags.spread(bags.reduce(np.add, exp_logits))
        self._pooled = bags.reduce(np.add, self.attention[:, None] * self._encoded)
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss with respect to all weights."""
        weights, bags = self._weights, self._bags
        grad_logits = (self.scores - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(grad_logits, weights["output"]))
        grad_attention_logits = self.attention * (
            (self._encoded - bags.spread(self._pooled)) * grad_pooled
        ).sum(axis=1)
        grad_product = np.outer(grad_attention_logits, weights["attention"])
        grad_content = grad_product * self._gate * (1 - self._content**2)
        grad_gate = grad_product * self._content * self._gate * (1 - self._gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded = self.attention[:, None] * grad_pooled + grad_via_attention
        grad_preactivation = grad_encoded * (1 - self._encoded**2)
        return {
            "encoder": bags.features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "attention": (self._content * self._gate).T @ grad_attention_logits,
            "output": self._pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with a few thousand parameters, regardless of corpus size."""

    weights: Weights
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the documents that have a ``label`` of 1 (good) or 0 in ``labels``, joined on ``doc_id``.

        Null ids and other label values are ignored, and multiple labels for one id are averaged. If no document is
        labelled, the model scores every text 0.5.
        """
        bags, targets = _sample_training_data(docs, labels, config)
        return cls(_train(bags, targets, config), config.passage_words)

    def judgement(self, text: Column) -> Column:
        """Return a struct of ``score`` (0 to 1), ``n_passages``, zero-based ``top_passage`` and ``top_attention``."""

        @arrow_udf(
            "score double, n_passages long, top_passage long, top_attention double"
        )
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._assess(batch) for batch in iter_text_batches(texts)]
            )

        return predict(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the fields of :meth:`judgement` as columns. Empty and null texts are also scored."""
        prediction = self.judgement(col("text"))
        return docs.withColumns(
            {
                name: prediction[name]
                for name in ("score", "n_passages", "top_passage", "top_attention")
            }
        )

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        bags = Bags.of(texts, self.passage_words)
        result = AttentionPass(self.weights, bags)
        max_attention = bags.reduce(np.maximum, result.attention)
        top_positions = np.where(
            result.attention == bags.spread(max_attention),
            ranges(0 * bags.sizes, bags.sizes),
            bags.sizes.max(),
        )
        # Floating-point error in matrix products varies with batch shape, so round to give equal texts equal scores.
        fields = {
            "score": result.scores.round(9),
            "n_passages": bags.sizes,
            "top_passage": bags.reduce(np.minimum, top_positions),
            "top_attention": max_attention.round(9),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[Bags, np.ndarray]:
    """Collect the bags and labels of the training sample, in an order that does not depend on partitioning."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    # Add the size of one feature vector per row so that the byte limit also bounds duplicate empty rows.
    row_bytes = coalesce(octet_length("text"), lit(0)) + 4 * _NUM_FEATURES
    sizes = docs.groupBy("doc_id").agg(F.sum(row_bytes).alias("bytes"))
    candidates = sizes.join(valid_labels, "doc_id").orderBy(
        xxhash64(lit(config.seed), "doc_id"), "doc_id"
    )
    selected, remaining_bytes = [], config.max_bytes
    for doc_id, size, label in candidates.limit(config.max_documents).collect():
        if size <= remaining_bytes:
            selected.append((doc_id, label))
            remaining_bytes -= size

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        bag_batches = (
            Bags.of(batch, config.passage_words) for batch in iter_text_batches(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(
                    lengths_to_offsets(bags.sizes * _NUM_FEATURES),
                    bags.features.ravel(),
                )
                for bags in bag_batches
            ]
        )

    schema = pa.struct({"doc_id": pa.int64(), "label": pa.float64()})
    sample = docs.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(selected, schema))
    )
    table = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            "doc_id",
            xxhash64("text").alias("tie"),
            "label",
            extract_features("text").alias("features"),
        )
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("tie", "ascending")])
    )
    matrix = pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    return (
        Bags(
            matrix, pc.list_value_length(table["features"]).to_numpy() // _NUM_FEATURES
        ),
        table["label"].to_numpy(),
    )


def init_weights(config: TrainingConfig) -> Weights:
    """Initialise the hidden layers randomly and the output layer to zero, so every initial score is 0.5."""
    rng = np.random.default_rng(config.seed)
    encoding_size = config.encoding_size
    attention_size = config.attention_size
    shapes = {
        "encoder": (_NUM_FEATURES, encoding_size),
        "content": (encoding_size, attention_size),
        "gate": (encoding_size, attention_size),
        "attention": (attention_size,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(encoding_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }


def _train(bags: Bags, labels: np.ndarray, config: TrainingConfig) -> Weights:
    """Train with AdamW on random mini-batches of bags, decaying the learning rate linearly to zero."""
    weights = init_weights(config)
    if not len(labels):
        return weights
    rng = np.random.default_rng(config.seed)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, config.steps + 1):
        batch_indices = rng.choice(
            len(labels), min(config.bags_per_step, len(labels)), replace=False
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, gradient in (
            AttentionPass(weights, bags.take(batch_indices))
            .gradients(labels[batch_indices])
            .items()
        ):
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (
                update + config.weight_decay * weights[name]
            )
    return weights
