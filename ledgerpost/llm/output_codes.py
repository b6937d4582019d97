"""Error-correcting output codes (Dietterich and Bakiri, 1995), with loss-weighted decoding (Escalera et al., 2010).

Each class is assigned a binary codeword, and one binary classifier is trained per bit. Codewords are far
apart in Hamming distance, so the correct one is still the nearest when a few bits are mispredicted.
"""

from dataclasses import dataclass
from math import ceil, log2

import numpy as np

_MAX_EXHAUSTIVE_CODE_CLASSES = 6
_RANDOM_CODE_TRIALS = 50
_NEWTON_STEPS = 25
_RIDGE = 1e-3


@dataclass(frozen=True)
class OutputCode:
    """A fitted model: +1/-1 class ``codewords``, per-bit classifier ``weights`` and per-class decoding weights (``trust``)."""

    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each classifier's log-odds that its bit is +1."""
        return np.einsum("rf,fb->rb", features, self.weights)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return class probabilities from each codeword's logistic loss, with bits weighted by ``trust``."""
        loss = sum(
            np.einsum(
                "rb,cb->rc",
                np.logaddexp(0, -bit * margins),
                self.trust * (self.codewords == bit),
            )
            for bit in (1, -1)
        )
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_output_code(
    features: np.ndarray, labels: np.ndarray, num_classes: int
) -> OutputCode:
    """Fit one logistic classifier per bit, with balanced class weights. Every class must have examples.

    A class's decoding weight for a bit is proportional to that bit's accuracy on the class's examples.
    """
    codewords = design_codewords(num_classes)
    bits = codewords[labels]
    sample_weights = 1 / (num_classes * np.bincount(labels)[labels])
    weights = np.zeros((features.shape[1], bits.shape[1]))
    for bit, targets in enumerate(bits.T):
        weights[:, bit] = _fit_logistic_weights(features, targets, sample_weights)
    is_correct = (features @ weights) * bits > 0
    correct_counts = np.array(
        [is_correct[labels == label].sum(axis=0) + 1 for label in range(num_classes)]
    )
    return OutputCode(
        codewords,
        weights,
        bits.shape[1] * correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def design_codewords(num_classes: int) -> np.ndarray:
    """Return an exhaustive code for a small number of classes, otherwise the best-separated of several random codes."""
    if num_classes <= _MAX_EXHAUSTIVE_CODE_CLASSES:
        splits = np.arange(1, 2 ** (num_classes - 1))
        return 2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_bits = 2 * (np.arange(num_classes) % 2) - 1
    balanced_splits = np.tile(balanced_bits[:, None], ceil(10 * log2(num_classes)))
    codes = [rng.permuted(balanced_splits, axis=0) for _ in range(_RANDOM_CODE_TRIALS)]
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max()
    )


def _fit_logistic_weights(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, targets * (features @ weights)))
        gradient = (
            features.T @ (sample_weights * targets * error_prob) - _RIDGE * weights
        )
        hessian = (
            features.T * (sample_weights * error_prob * (1 - error_prob))
        ) @ features + _RIDGE * np.eye(len(weights))
        weights += (step := np.linalg.solve(hessian, gradient))
        if np.abs(step).max() < 1e-6:
            break
    return weights
