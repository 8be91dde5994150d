"""Train a support vector machine (SVM) on text windows and use it to score texts."""

from collections.abc import Sequence
from itertools import product

import numpy as np

from courseloom.llm.sentences import SEPARATOR, as_text, encode_texts
from courseloom.llm.string_kernel import (
    WINDOW_RADIUS,
    TAIL_LENGTH,
    TAPER_WEIGHTS,
    KERNEL_CONFIGS,
    WINDOW_WIDTH,
    LandmarkIndex,
    Nystrom,
    tapered_sums,
)

# One dict per kernel config, mapping each landmark passage to its weight in the decision function.
Coefficients = list[dict[str, float]]

# The intercept is fixed so that a window with no matching features lies on the clean class margin.
BIAS = -1.0

_REGULARIZATION = 0.3
_MAX_NEWTON_STEPS = 30
_ROW_BATCH_SIZE = 512


def extract_windows(symbols: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the window of symbols around each position in ``centers``, one per row."""
    return np.pad(symbols, (WINDOW_RADIUS, WINDOW_WIDTH))[
        centers[:, None] + np.arange(WINDOW_WIDTH)
    ]


class WindowScorer:
    """Scores every window of a text. Landmarks are precombined into one weight per subsequence."""

    def __init__(self, coefficients: Coefficients):
        self._views = []
        for config, by_passage in zip(KERNEL_CONFIGS, coefficients):
            landmarks = LandmarkIndex(config, list(by_passage))
            self._views.append(
                (landmarks, landmarks.weigh(np.array(list(by_passage.values()))))
            )

    def evidence(self, symbols: np.ndarray) -> np.ndarray:
        kernel_scores = (
            landmarks.evidence(symbols, weights) for landmarks, weights in self._views
        )
        return sum(kernel_scores, np.zeros(len(symbols), np.float32))

    def worst(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum margin and the first window that attains it.

        Windows never cross text boundaries, so results do not depend on the order of the texts.
        """
        symbols, offsets = encode_texts(texts, WINDOW_RADIUS + TAIL_LENGTH)
        scores = np.where(symbols, tapered_sums(self.evidence(symbols)), -np.inf)
        max_scores = np.maximum.reduceat(scores, offsets[:-1])
        max_positions = np.flatnonzero(scores == max_scores.repeat(np.diff(offsets)))
        centers = max_positions[np.searchsorted(max_positions, offsets[:-1])]
        return max_scores.astype(float) + BIAS, extract_windows(symbols, centers)

    def culprits(self, windows: np.ndarray) -> list[str]:
        """Return the passage that contributes most to each window's score, expanded to whole words."""
        contributions = (
            self.evidence(windows.ravel()).reshape(windows.shape) * TAPER_WEIGHTS
        )
        passages = []
        for window, weights in zip(windows, contributions):
            text = as_text(window.clip(SEPARATOR))
            top_positions = np.flatnonzero(weights >= weights.max() / 3)
            stop = f"{text} ".find(" ", top_positions[-1] + KERNEL_CONFIGS[0].length)
            passages.append(
                text[text.rfind(" ", 0, top_positions[0] + 1) + 1 : stop].strip()
            )
        return passages


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method (Keerthi and DeCoste, JMLR 2005)."""

    def signed_outputs(direction: np.ndarray) -> np.ndarray:
        return labels * (features @ direction.astype(features.dtype))

    support = np.zeros(len(features), bool)
    hessian = _REGULARIZATION * np.eye(len(weights))
    for _ in range(_MAX_NEWTON_STEPS):
        slacks = 1 - labels * BIAS - signed_outputs(weights)
        # Only windows that entered or left the support set change the Hessian.
        changed = np.flatnonzero(support != (slacks > 0))
        support = slacks > 0
        for batch in np.array_split(changed, len(changed) // _ROW_BATCH_SIZE + 1):
            rows = features[batch].astype(float)
            hessian += (rows.T * np.where(support[batch], 1, -1)) @ rows
        neg_loss_gradient = (labels * slacks * support).astype(
            features.dtype
        ) @ features
        step = np.linalg.solve(hessian, neg_loss_gradient - _REGULARIZATION * weights)

        step_sizes = np.array([0, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.75, 1])[:, None]
        losses = np.sum(
            (slacks - step_sizes * signed_outputs(step)).clip(0) ** 2, axis=1
        )
        losses += _REGULARIZATION * np.sum((weights + step_sizes * step) ** 2, axis=1)
        weights = weights + step_sizes[losses.argmin()] * step
        if losses.min() >= 0.99 * losses[0]:
            break
    return weights


class IncrementalSvm:
    """SVM trained on a growing set of labelled windows. Each fit warm-starts from the previous one."""

    def __init__(self, tolerance: float, max_landmarks: int):
        self._tolerance = tolerance
        self._most_landmarks = max_landmarks
        self._spaces = [Nystrom(config) for config in KERNEL_CONFIGS]
        self._weights = [np.zeros(0) for _ in KERNEL_CONFIGS]
        self._windows = np.zeros((0, WINDOW_WIDTH), np.uint32)
        self._signs = np.zeros(0)

    def add(self, windows: np.ndarray, passages: Sequence[str], toxic: bool) -> None:
        """Add training windows that share one label, with their key passages as landmark candidates.

        Clean passages become landmarks only in kernels that take word gaps into account, so they
        cannot cancel out the score of an obfuscated insult.
        """
        self._windows = np.vstack([self._windows, windows])
        self._signs = np.append(self._signs, np.full(len(windows), 1 if toxic else -1))
        spaces = [
            space for space in self._spaces if toxic or space.landmarks.view.reads_gaps
        ]
        for space, offset in product(spaces, range(0, len(passages), _ROW_BATCH_SIZE)):
            batch = passages[offset : offset + _ROW_BATCH_SIZE]
            space.extend(batch, self._tolerance, self._most_landmarks)

    def fit(self) -> Coefficients:
        sizes = [len(space.whitening) for space in self._spaces]
        initial_weights = [
            np.pad(previous, (0, size - len(previous)))
            for previous, size in zip(self._weights, sizes)
        ]
        fitted_weights = _minimize_squared_hinge(
            self._features(sum(sizes)), self._signs, np.concatenate(initial_weights)
        )
        self._weights = np.split(fitted_weights, np.cumsum(sizes)[:-1])
        return [
            dict(zip(space.landmarks.passages, (space.whitening @ weights).tolist()))
            for space, weights in zip(self._spaces, self._weights)
        ]

    def _features(self, width: int) -> np.ndarray:
        features = np.empty((len(self._windows), width), np.float32)
        spaces = [
            (space.landmarks, space.whitening.astype(np.float32))
            for space in self._spaces
        ]
        for offset in range(0, len(features), _ROW_BATCH_SIZE):
            batch = self._windows[offset : offset + _ROW_BATCH_SIZE]
            parts = [
                landmarks.of_windows(batch).astype(np.float32) @ whitening
                for landmarks, whitening in spaces
            ]
            features[offset : offset + len(batch)] = np.hstack(parts)
        return features
