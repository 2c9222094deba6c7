"""The Adam optimiser (Kingma and Ba, 2015).

The state is stored in plain nested dictionaries so that it can be averaged across replicas.
"""

import math
from typing import TypedDict

import numpy as np

from hearthmark.models.neural.layers import Weights

_BETA1 = 0.9
_BETA2 = 0.999
_EPSILON = 1e-7
_FLUSH_THRESHOLD = 1e-15

_STATE_FIELDS = ("weights", "first_moments", "second_moments")
# Sized so that a chunk's weights, moments and gradients stay in the CPU cache during a step.
_CHUNK_SIZE = 24_576
_CACHE_LINE_BYTES = 64


class AdamState(TypedDict):
    weights: Weights
    first_moments: Weights
    second_moments: Weights
    steps: float


def initial_state(weights: Weights) -> AdamState:
    def zeros() -> Weights:
        return {name: np.zeros_like(values) for name, values in weights.items()}

    return AdamState(
        weights=weights, first_moments=zeros(), second_moments=zeros(), steps=0.0
    )


def update(
    state: AdamState, gradients: Weights, rate: float, scratch: np.ndarray | None = None
) -> None:
    """Apply one Adam step in place. `scratch` is an optional two-row buffer for 1-D arrays."""
    state["steps"] += 1
    steps = state["steps"]
    step_size = rate * math.sqrt(1 - _BETA2**steps) / (1 - _BETA1**steps)
    for name, gradient in gradients.items():
        first_moment = state["first_moments"][name]
        second_moment = state["second_moments"][name]
        delta, denominator = (
            (None, None) if scratch is None else scratch[:, : len(gradient)]
        )
        delta = np.subtract(gradient, first_moment, out=delta)
        delta *= 1 - _BETA1
        first_moment += delta
        np.square(gradient, out=delta)
        delta -= second_moment
        delta *= 1 - _BETA2
        second_moment += delta
        denominator = np.sqrt(second_moment, out=denominator)
        denominator += _EPSILON
        np.multiply(first_moment, step_size, out=delta)
        delta /= denominator
        state["weights"][name] -= delta


def flush_to_zero(state: AdamState) -> None:
    """Set near-zero values to zero before they decay into slow subnormal floats."""
    for field in _STATE_FIELDS:
        threshold = (
            _FLUSH_THRESHOLD**2 if field == "second_moments" else _FLUSH_THRESHOLD
        )
        for values in state[field].values():
            values[np.abs(values) < threshold] = 0


class Replica:
    """A task-local copy of the optimiser `state`, with buffers for each batch's `gradients`.

    Weights, moments and gradients are each packed contiguously, so a step iterates over a few
    cache-sized chunks regardless of the number and sizes of the network's arrays.
    """

    def __init__(self, state: AdamState) -> None:
        self.state = AdamState(**state)
        self._runs = AdamState(**state)
        for field in _STATE_FIELDS:
            self.state[field], self._runs[field] = _pack_contiguous(state[field])
        zeros = {
            name: np.zeros_like(values) for name, values in state["weights"].items()
        }
        self.gradients, self._gradient_runs = _pack_contiguous(zeros)
        self._scratch = _aligned_zeros(2 * _CHUNK_SIZE, np.result_type(*zeros.values()))

    def update(self, rate: float) -> None:
        update(self._runs, self._gradient_runs, rate, self._scratch.reshape(2, -1))
        self.state["steps"] = self._runs["steps"]


def _pack_contiguous(arrays: Weights) -> tuple[Weights, Weights]:
    """Copy the arrays into one buffer and return views of it by name and by fixed-size chunk."""
    dtype = np.result_type(*arrays.values())
    alignment = _CACHE_LINE_BYTES // dtype.itemsize
    offsets, end = {}, 0
    for name in sorted(arrays):
        offsets[name], end = end, end + alignment * math.ceil(
            arrays[name].size / alignment
        )
    buffer, views = _aligned_zeros(end, dtype), {}
    for name, values in arrays.items():
        views[name] = buffer[offsets[name] :][: values.size].reshape(values.shape)
        views[name][...] = values
    return views, {
        str(i): buffer[i : i + _CHUNK_SIZE] for i in range(0, end, _CHUNK_SIZE)
    }


def _aligned_zeros(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, where SIMD instructions are fastest."""
    buffer = np.zeros(size * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + size * dtype.itemsize].view(dtype)
