"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 100, 301)


@dataclass(frozen=True)
class TrainingSettings:
    """Hidden layer size and training hyperparameters for AdamW (Adam with decoupled weight decay)."""

    hidden_units: int = 32
    steps: int = 3000
    batch_rows: int = 128
    learning_rate: float = 0.005
    weight_decay: float = 0.3
    input_noise: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, a ReLU hidden layer, and one logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1. Each row's result is independent of the rest of the batch."""
        hidden = (
            np.einsum(
                "ri,ih->rh", (inputs - self.centre) / self.scale, self.hidden_weights
            )
            + self.hidden_bias
        )
        return (
            np.einsum("rh,h->r", np.maximum(hidden, 0), self.output_weights)
            + self.output_bias
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for every row."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings = TrainingSettings(),
) -> Network:
    """Fit the weights on a stratified 80% split and the temperature on the rest.

    With no training rows, the network always predicts 0.5.
    """
    calibration_mask = np.zeros(len(labels), bool)
    for label in (0, 1):
        calibration_mask[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    network = _fit_weights(
        inputs[~calibration_mask], labels[~calibration_mask], settings
    )
    logits = network.logits(inputs[calibration_mask])
    return replace(
        network, temperature=fit_temperature(logits, labels[calibration_mask])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 for empty input.

    Targets are smoothed (Platt, 1999), which keeps the optimum finite for separable classes.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        (np.logaddexp(0, logits / temperature) - targets * logits / temperature).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _fit_weights(
    inputs: np.ndarray, labels: np.ndarray, settings: TrainingSettings
) -> Network:
    rng, (n_rows, n_inputs), n_hidden = (
        np.random.default_rng(settings.seed),
        inputs.shape,
        settings.hidden_units,
    )
    hidden_weights = rng.normal(0, (2 / n_inputs) ** 0.5, (n_inputs, n_hidden))
    params = [hidden_weights, np.zeros(n_hidden), np.zeros(n_hidden), np.zeros(())]
    if not n_rows:
        return Network(np.zeros(n_inputs), np.ones(n_inputs), *params)

    centre = inputs.mean(axis=0, dtype=np.float64)
    scale = np.maximum(inputs.std(axis=0, dtype=np.float64), 1e-6)
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, settings.steps + 1):
        rows = rng.integers(n_rows, size=settings.batch_rows)
        batch = (
            inputs[rows] - centre
        ) / scale + settings.input_noise * rng.standard_normal((len(rows), n_inputs))
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        grads = _compute_gradients(params, batch, labels[rows])
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * (update + settings.weight_decay * param)
    return Network(centre, scale, *params)


def _compute_gradients(
    params: list[np.ndarray], batch: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean cross-entropy with respect to each parameter array."""
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(batch @ hidden_weights + hidden_bias, 0)
    logit_grads = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return [
        batch.T @ hidden_grads,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden,
        logit_grads.sum(),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
