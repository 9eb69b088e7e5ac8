"""Document quality classifier: a linear SVM with Naive Bayes features (NBSVM).

Each text is represented as a set of n-grams. The binary indicators are scaled by their log-count
ratio between high- and low-quality documents, and a hinge-loss model is fitted to the result (Wang
and Manning, 2012). N-grams are extracted from both tokens and token shapes; the shapes generalize
to words and languages that are missing from the labelled data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from threadmill.llm.sampling import sample_examples
from threadmill.llm.svm import confidence, fit_linear_svm
from threadmill.llm.texts import ngram_hashes, apply_text_udf, mix64

MAX_EXAMPLES = 8000
MAX_EXAMPLE_BYTES = 64 << 20

_TOKEN_BITS, _SHAPE_BITS = 19, 16
_SHAPE_FEATURE_OFFSET = 1 << _TOKEN_BITS
_N_FEATURES = _SHAPE_FEATURE_OFFSET + (1 << _SHAPE_BITS)

# Byte class flags. The low three bits determine which adjacent bytes form a single token.
_WORD, _MARK, _BREAK, _LOWER, _UPPER, _DIGIT, _REPEATED = (1 << bit for bit in range(7))
_BYTE_CLASSES = np.full(256, _MARK, np.uint8)
_BYTE_CLASSES[list(b" \t\v\f")] = 0
_BYTE_CLASSES[list(b"\r\n")] = _BREAK
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _WORD | _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _WORD | _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _WORD | _DIGIT
_BYTE_CLASSES[128:] = _WORD
_BYTE_HASHES = mix64(np.arange(32 * 256, dtype=np.uint64))


class QualityModel(NamedTuple):
    """One weight per hashed n-gram, premultiplied by its log-count ratio, and a bias term."""

    weights: np.ndarray
    bias: float


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    cost: float = 1.0,
) -> QualityModel:
    """Train on a bounded sample of the labelled documents, with an equal quota per class.

    With no labels, every text scores 0.5. With only one class, that class is always predicted.

    Args:
        labels: `doc_id` and `quality`, 1 for good and 0 for bad. Other values are ignored.
        max_examples, max_bytes: sample size limits, in rows and in bytes of text.
        cost: the weight of the hinge loss relative to the regularization term.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "quality = 1 AS label"
    )
    examples = sample_examples(documents, valid_labels, max_examples, max_bytes)

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("label", "ascending"), ("rank", "ascending")])
        features = [row.values.to_numpy() for row in sample["features"]]
        model = _fit_nbsvm(features, sample["label"].to_pylist(), cost)
        return pa.table({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    model_rows = (
        examples.select(
            "label",
            "rank",
            apply_text_udf(_ngram_features, "text", "array<int>").alias("features"),
        )
        .groupBy(lit("sample"))
        .applyInArrow(fit, "weights binary, bias double")
        .collect()
    )
    if not model_rows:
        return QualityModel(np.zeros(_N_FEATURES, np.float32), 0.0)
    return QualityModel(
        np.frombuffer(model_rows[0].weights, np.float32), model_rows[0].bias
    )


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the text. An empty text has no n-grams, so only the bias applies.
    """
    scored = documents.withColumn("score", _quality_score(documents, model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep only the rows with a quality score of at least `min_score`."""
    return documents.filter(_quality_score(documents, model) >= min_score)


def _quality_score(documents: DataFrame, model: QualityModel) -> Column:
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def score(data: bytes) -> float:
        features = _ngram_features(data)
        return confidence(
            weights.value.take(features) @ _normalized_indicators(features) + bias
        )

    return apply_text_udf(score, "text", "double")


def _fit_nbsvm(
    features: list[np.ndarray], labels: list[bool], cost: float
) -> QualityModel:
    if all(labels) or not any(labels):
        return QualityModel(
            np.zeros(_N_FEATURES, np.float32), 1.0 if labels[0] else -1.0
        )
    counts = np.zeros((2, _N_FEATURES))
    for feature_indices, label in zip(features, labels):
        counts[int(label), feature_indices] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    log_ratios = np.zeros(_N_FEATURES)
    log_ratios[seen] = np.log(positive_probs / negative_probs)

    scaled = [
        (f, (log_ratios[f] * _normalized_indicators(f)).astype(np.float32))
        for f in features
    ]
    weights, bias = fit_linear_svm(scaled, labels, _N_FEATURES, cost)
    return QualityModel((weights * log_ratios).astype(np.float32), bias)


def _ngram_features(data: bytes) -> np.ndarray:
    """Return sorted, distinct feature indices for token 1- and 2-grams and shape 1- to 3-grams.

    A token is a word, a run of punctuation or a line break. A word's shape encodes whether it
    contains lowercase letters, uppercase letters and digits, and whether it repeats the previous
    word. Other tokens use the token hash as their shape.
    """
    if not data:
        return np.empty(0, np.int32)
    byte_values = np.frombuffer(data, np.uint8)
    byte_classes = _BYTE_CLASSES.take(byte_values)
    token_types = byte_classes & (_WORD | _MARK | _BREAK)
    boundaries = np.flatnonzero(
        np.concatenate([[True], token_types[1:] != token_types[:-1], [True]])
    )
    starts = boundaries[:-1]
    offsets = np.arange(len(byte_values)) - np.repeat(starts, boundaries[1:] - starts)
    is_token = token_types[starts] != 0
    tokens = np.add.reduceat(
        _BYTE_HASHES.take((offsets & 31) << 8 | byte_values), starts
    )[is_token]
    token_flags = np.bitwise_or.reduceat(byte_classes, starts)[is_token]

    word_indices = np.flatnonzero(token_flags & _WORD)
    token_flags[
        word_indices[1:][tokens[word_indices[1:]] == tokens[word_indices[:-1]]]
    ] |= _REPEATED
    shapes = np.where(token_flags & _WORD, token_flags, tokens)
    token_features = ngram_hashes(tokens, 2) >> (64 - _TOKEN_BITS)
    shape_features = (
        ngram_hashes(shapes, 3) >> (64 - _SHAPE_BITS)
    ) + _SHAPE_FEATURE_OFFSET
    features = np.sort(
        np.concatenate([token_features, shape_features]).astype(np.int32)
    )
    return features[np.diff(features, prepend=-1) != 0]


def _normalized_indicators(features: np.ndarray) -> np.ndarray:
    """Return indicator values, L2-normalized separately for token and shape features."""
    n_tokens = int(features.searchsorted(_SHAPE_FEATURE_OFFSET))
    sizes = [n_tokens, len(features) - n_tokens]
    return np.repeat([max(size, 1) ** -0.5 for size in sizes], sizes)
