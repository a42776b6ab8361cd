"""Language-independent text quality signals and a logistic regression classifier that uses them."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gavelworks.llm.words import WHITESPACE_TABLE, WordBatch, combine_hashes

SIGNALS = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "short_words",
    "long_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "brevity",
    "length",
)

_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(code) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for code in range(256)
)


def signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`SIGNALS` over each full text; NaN for texts without words."""
    words = WordBatch.of(texts, WHITESPACE_TABLE)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    trigram_hashes = combine_hashes(
        combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:]
    )
    arrays_by_text = map(words.by_text, (lengths, hashes, trigram_hashes))
    rows = map(
        _compute_signals, texts.cast(pa.large_binary()).to_pylist(), *arrays_by_text
    )
    return np.array(list(rows)).reshape(len(texts), len(SIGNALS))


def _compute_signals(
    text: bytes, lengths: np.ndarray, words: np.ndarray, triples: np.ndarray
) -> list[float]:
    if not (num_words := len(words)):
        return [math.nan] * len(SIGNALS)
    class_ids = text.translate(_CHAR_CLASS_BY_BYTE)
    sorted_words = np.sort(words)
    triples = np.sort(triples[: max(0, num_words - 2)])
    run_ends = np.flatnonzero(sorted_words[1:] != sorted_words[:-1])
    word_signal_counts = (
        np.count_nonzero(lengths <= 3),
        np.count_nonzero(lengths > 20),
        np.diff(np.concatenate([[-1], run_ends, [num_words - 1]])).max() - 1,
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(triples[1:] == triples[:-1]),
    )
    ratios = [
        class_ids.count(class_id) / len(text) for class_id in range(len(_CHAR_CLASSES))
    ]
    ratios += [count / num_words for count in word_signal_counts]
    # The square-root transform spreads out the many ratios near zero.
    return [*map(math.sqrt, ratios), 1 / math.sqrt(num_words), math.log(num_words)]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class DocumentClassifier:
    """Predicts the log odds that a text is good, under the training class prior ``base_logit``."""

    weights: np.ndarray
    intercept: float
    base_logit: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
    ) -> DocumentClassifier:
        """Fit ridge logistic regression by Newton's method. A single class yields zero weights."""
        base_logit = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if labels.all() or not labels.any():
            return cls(np.zeros(len(SIGNALS)), base_logit, base_logit)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        coefs = np.zeros(design.shape[1])
        for _ in range(100):
            probs = sigmoid(design @ coefs)
            hessian = (design.T * probs * (1 - probs)) @ design
            gradient = design.T @ (labels - probs) - penalty * coefs
            step = np.linalg.solve(hessian + penalty * np.eye(len(coefs)), gradient)
            coefs += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[:-1] / scale
        return cls(weights, float(coefs[-1] - weights @ mean), base_logit)

    def logits(self, texts: pa.Array) -> pa.Array:
        """Return the log odds for each text; null for texts without words."""
        return pa.array(
            signals(texts) @ self.weights + self.intercept, from_pandas=True
        )
