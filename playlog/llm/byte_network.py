"""A small CNN classifier over byte windows: convolution, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
PADDING_ID = 256

_SYMBOLS = np.array([*bytes(range(256)).lower(), PADDING_ID], np.int16)
_BATCH_WINDOWS = 64
_MIN_CROP_BYTES = 8


def extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one row per window of ``sizes`` bytes at ``starts``, lowercased and right-padded."""
    padded = np.concatenate([data, np.zeros(WINDOW_BYTES, np.uint8)])
    windows = _SYMBOLS[sliding_window_view(padded, WINDOW_BYTES)[starts]]
    windows[np.arange(WINDOW_BYTES) >= sizes[:, None]] = PADDING_ID
    return windows


class ByteCNN:
    """A CNN with several kernel widths over one-hot bytes, convolving by summing table lookups."""

    def __init__(
        self,
        num_classes: int,
        kernel_widths: Sequence[int],
        num_filters: int,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self.kernels = [
            self._drawn(width, PADDING_ID + 1, num_filters) for width in kernel_widths
        ]
        for kernel in self.kernels:
            kernel[:, PADDING_ID] = 0
        self.filter_bias = np.zeros(len(kernel_widths) * num_filters, np.float32)
        self.weights = self._drawn(len(kernel_widths) * num_filters, num_classes)
        self.class_bias = np.zeros(num_classes, np.float32)

    def _drawn(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.filter_bias, self.weights, self.class_bias]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the padded input ids and one feature map per kernel width.

        Input ids are indexed by (position, window) and feature maps by (position, window, filter).
        """
        input_ids = np.full(
            (WINDOW_BYTES + max(map(len, self.kernels)), len(windows)), PADDING_ID
        )
        input_ids[:WINDOW_BYTES] = windows.T
        feature_maps = []
        for kernel in self.kernels:
            feature_map = kernel[0].take(input_ids[:WINDOW_BYTES], axis=0, mode="clip")
            for tap in range(1, len(kernel)):
                feature_map += kernel[tap].take(
                    input_ids[tap : tap + WINDOW_BYTES], axis=0, mode="clip"
                )
            feature_maps.append(feature_map)
        return input_ids, feature_maps

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.concatenate(
            [feature_map.max(axis=0) for feature_map in feature_maps], axis=1
        )
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.weights + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        probabilities = np.empty((len(windows), len(self.class_bias)))
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            probabilities[batch] = self._classify(self._convolve(windows[batch])[1])[1]
        return probabilities

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of ``parameters``."""
        input_ids, feature_maps = self._convolve(windows)
        hidden, grad_logits = self._classify(feature_maps)
        grad_logits[np.arange(len(targets)), targets] -= 1
        grad_logits /= len(targets)
        grad_pooled = grad_logits @ self.weights.T * (hidden > 0)
        grad_kernels = []
        window_indices = np.arange(len(windows))[:, None]
        for kernel, feature_map, grad_output in zip(
            self.kernels, feature_maps, np.split(grad_pooled, len(feature_maps), axis=1)
        ):
            # Max pooling propagates the gradient only to the argmax position.
            max_positions = feature_map.argmax(axis=0)
            grad_kernel = np.zeros_like(kernel)
            for tap in range(len(kernel)):
                indices = input_ids[max_positions + tap, window_indices], np.arange(
                    kernel.shape[2]
                )
                np.add.at(grad_kernel[tap], indices, grad_output)
            grad_kernel[:, PADDING_ID] = 0
            grad_kernels.append(grad_kernel)
        return [
            *grad_kernels,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def fit(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Train with Adam, randomly cropping about half of each batch to simulate short texts."""
        first_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        second_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        for step in range(1, steps + 1):
            batch_indices = self._random.integers(len(windows), size=_BATCH_WINDOWS)
            crop_sizes = self._random.integers(
                _MIN_CROP_BYTES, 2 * WINDOW_BYTES, size=(len(batch_indices), 1)
            )
            batch = np.where(
                np.arange(WINDOW_BYTES) < crop_sizes, windows[batch_indices], PADDING_ID
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for parameter, gradient, first_moment, second_moment in zip(
                self.parameters,
                self.gradients(batch, targets[batch_indices]),
                first_moments,
                second_moments,
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
