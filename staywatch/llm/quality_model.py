"""A quality classifier: a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    xxhash64,
)

from staywatch.llm.tasks import with_arrow_columns
from staywatch.llm.words import (
    Spans,
    byte_mask,
    concat_ranges,
    mix64,
    duplicate_masks,
    split_lines,
    split_words,
)

_WORD_FEATURES = 4096
_METADATA_FEATURES = 1024
_NUM_STATISTICS = 10
_NUM_BINS = 12
_NUM_FEATURES = _WORD_FEATURES + _NUM_STATISTICS * _NUM_BINS + _METADATA_FEATURES
_BYTE_CLASSES = [
    byte_mask(bytes(range(ord("A"), ord("Z") + 1))),
    byte_mask(b"0123456789"),
    byte_mask(b".,;:?"),
    byte_mask(b'!"#$%&()*+/<=>@[\\]^_`{|}~'),
]
_BATCH_ROWS = 64
_MIN_STEPS = 400


@dataclass(frozen=True)
class SparseRows:
    """A sparse document-feature matrix in CSR format. Every row has at least one non-zero feature."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)[row_indices]
        positions = np.repeat(self.offsets[row_indices], lengths) + concat_ranges(
            lengths
        )
        return SparseRows(
            np.concatenate([[0], np.cumsum(lengths)]),
            self.features[positions],
            self.values[positions],
        )


def _text_statistics(words: Spans, distinct_counts: np.ndarray) -> np.ndarray:
    """Compute statistics in the range [0, 1], with one row per text."""
    lines, has_word = split_lines(words)
    _, is_duplicate_line = duplicate_masks(
        lines.hashes + mix64(lines.text_numbers.astype(np.uint64))
    )
    byte_count = np.maximum(np.diff(words.bounds), 1)
    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(lines.per_text(has_word), 1)
    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (
        words.following() > 1
    )
    return np.column_stack(
        [
            *(
                words.count_bytes(byte_class) / byte_count
                for byte_class in _BYTE_CLASSES
            ),
            distinct_counts / np.minimum(word_count, _WORD_FEATURES),
            words.per_text(equals_next_word) / word_count,
            words.per_text(words.ends - words.starts <= 3) / word_count,
            words.counts / byte_count,
            lines.per_text(has_word) / word_count,
            lines.per_text(is_duplicate_line & has_word) / line_count,
        ]
    )


def extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse features from word frequencies scaled to unit norm, binned text statistics and hashed metadata."""
    words = split_words(texts)
    row_indices = np.arange(len(texts))
    word_buckets = (words.hashes % np.uint64(_WORD_FEATURES)).view(np.int64)
    word_keys, counts = np.unique(
        words.text_numbers * _NUM_FEATURES + word_buckets, return_counts=True
    )
    text_indices = word_keys // _NUM_FEATURES
    statistics = _text_statistics(
        words, np.bincount(text_indices, minlength=len(texts))
    )
    bins = np.minimum((np.sqrt(statistics) * _NUM_BINS).astype(np.int64), _NUM_BINS - 1)
    meta_buckets = (
        metadata.flatten().to_numpy().reshape(len(texts), -1) % _METADATA_FEATURES
    )
    indicators = np.hstack(
        [
            _WORD_FEATURES + _NUM_BINS * np.arange(_NUM_STATISTICS) + bins,
            _NUM_FEATURES - 1 - meta_buckets,
        ]
    )
    keys = np.concatenate(
        [word_keys, (row_indices[:, None] * _NUM_FEATURES + indicators).ravel()]
    )
    values = np.concatenate(
        [np.sqrt(counts / words.counts[text_indices]), np.ones(indicators.size)]
    ).astype(np.float32)
    order = np.argsort(keys, kind="stable")
    offsets = np.searchsorted(keys[order], np.arange(len(texts) + 1) * _NUM_FEATURES)
    return SparseRows(
        offsets, (keys[order] % _NUM_FEATURES).astype(np.int32), values[order]
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """A second-order factorisation machine with a global bias.

    ``parameters`` has one column per feature. Row 0 holds the linear weights and the other rows the latent factors.
    """

    bias: np.ndarray
    parameters: np.ndarray
    metadata_columns: tuple[str, ...] = ()

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's predicted probability, along with the per-feature terms and their sums.

        Pairwise interactions are computed as half the difference between the squared sum and the sum of squares,
        so the cost is linear in the number of features.
        """
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        sum_of_squares = np.add.reduceat(
            np.square(terms[1:]).sum(axis=0), rows.offsets[:-1]
        )
        logits = (
            self.bias + sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums

    def predict(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias and the parameters."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        lengths = np.diff(rows.offsets)
        grads = np.repeat(sums, lengths, axis=1) - terms
        grads[0] = 1
        grads *= np.repeat(errors, lengths) * rows.values
        return errors.sum(), np.array(
            [np.bincount(rows.features, grad, _NUM_FEATURES) for grad in grads]
        )

    def train(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Train in place using AdaGrad with weight decay on shuffled mini-batches."""
        learning_rate = 0.2
        weight_decay = 1e-3
        initial_accum = 1e-2
        bias_accum = initial_accum
        param_accum = np.full(self.parameters.shape, initial_accum)
        n_batches = -(-len(labels) // _BATCH_ROWS)
        for _ in range(max(epochs, _MIN_STEPS // n_batches)):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                bias_grad, grads = self.gradients(rows.take(batch), labels[batch])
                grads += weight_decay * self.parameters
                bias_accum = bias_accum + bias_grad**2
                param_accum = param_accum + grads**2
                self.bias[:] -= learning_rate * bias_grad / np.sqrt(bias_accum)
                self.parameters[:] -= learning_rate * grads / np.sqrt(param_accum)


def _hash_metadata(columns: Sequence[str]) -> Column:
    """Return an array with the hashes of the text's log2 size bucket and of each given column's value."""
    size_bucket = floor(log2(coalesce(octet_length("text"), lit(0)) + 1))
    return array(
        xxhash64(size_bucket), *(xxhash64(lit(name), col(name)) for name in columns)
    )


def _feature_lists(texts: pa.Array, metadata: pa.Array) -> dict:
    rows = extract_features(texts, metadata)
    offsets = rows.offsets.astype(np.int32)
    return {
        name: pa.ListArray.from_arrays(offsets, getattr(rows, name))
        for name in ("features", "values")
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = (),
    sample_documents: int = 8000,
    rank: int = 8,
    epochs: int = 6,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit a quality model on ``labels`` (doc_id, quality) and the matching documents.

    Training uses at most ``sample_documents`` labeled documents, sampled by a hash of their id. Labels other than
    0 and 1 are ignored, and multiple labels for one document are averaged. If there are no labels, the model scores
    every document 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        sample_documents
    )
    inputs = docs.select(
        "doc_id", "text", _hash_metadata(metadata_columns).alias("metadata")
    )
    examples = inputs.join(broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    schema = "features array<int>, values array<float>"
    examples = with_arrow_columns(
        examples, _feature_lists, schema, col("text"), col("metadata")
    )
    table = (
        examples.select("doc_id", "label", "features", "values")
        .toArrow()
        .sort_by("doc_id")
    )

    rng = np.random.default_rng(seed)
    model = FactorisationMachine(
        np.zeros(1),
        np.zeros((rank + 1, _NUM_FEATURES), np.float32),
        tuple(metadata_columns),
    )
    if len(table):
        features = table["features"].combine_chunks()
        values = table["values"].combine_chunks()
        rows = SparseRows(
            features.offsets.to_numpy(),
            features.values.to_numpy(),
            values.values.to_numpy(),
        )
        model.parameters[1:] = rng.normal(0, 0.02, (rank, _NUM_FEATURES))
        model.train(rows, table["label"].to_numpy(), epochs, rng)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, the probability of label 1, predicted from the full ``text`` and the model's metadata columns.

    A null text is scored as an empty string, and null metadata is treated as a separate category. Rows are scored
    independently, so duplicate rows get the same score. An empty input produces no rows, and an existing ``score``
    column is overwritten.
    """

    def score_batch(texts: pa.Array, metadata: pa.Array) -> dict:
        return {"score": model.predict(extract_features(texts, metadata))}

    return with_arrow_columns(
        docs,
        score_batch,
        "score double",
        col("text"),
        _hash_metadata(model.metadata_columns),
    )
