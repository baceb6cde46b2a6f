"""A character-level BiLSTM-CRF for tagging spans in text.

Arrays have shape (time, direction, feature, window), so a single matrix multiplication advances both
directions of hundreds of windows by one time step. Input is ASCII; other characters are replaced with `?`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.batches import lengths_to_offsets, concat_ranges

HIDDEN, EMBEDDING = 12, 8
# Windows overlap by 2 * MARGIN. Each character is scored by the window whose central region contains it.
STRIDE, MARGIN = 320, 32
OUTSIDE_TAG = 0

_PADDING = b"\n"
_WINDOWS_PER_BATCH = 400
_TRAINING_CHARS, _TRAINING_WINDOWS = 112, 32
# Keeps the cubic's error in `_compute_sigmoid_denominators` below rounding error (a few millionths of a gate value).
_MIN_SQUARINGS = 6
_CUBIC_SCALE = 6 ** (1 / 3)


class Span(NamedTuple):
    """A half-open range [start, end) of code points."""

    kind: str
    start: int
    end: int


class LabelledText(NamedTuple):
    """A text annotated with all of its spans."""

    text: str
    spans: Sequence[Span]


class _Weights(NamedTuple):
    embeddings: np.ndarray
    # Per direction, maps (hidden state, embedding, 1) to the input, forget and output gates and the cell candidate.
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


class _ForwardPass(NamedTuple):
    scores: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray


@dataclass(frozen=True)
class CharTagger:
    """A trained tagger with a few thousand parameters. Tag 0 is `OUTSIDE_TAG`, and tag n is `kinds[n - 1]`."""

    kinds: tuple[str, ...]
    weights: _Weights

    @classmethod
    def fit(
        cls,
        examples: Sequence[LabelledText],
        steps: int = 400,
        learning_rate: float = 0.03,
        seed: int = 0,
    ) -> "CharTagger":
        """Maximize the likelihood of the labelled tag sequences with Adam, on random windows of the examples."""
        kinds = tuple(
            sorted({span.kind for example in examples for span in example.spans})
        )
        rng = np.random.default_rng(seed)
        weights = _init_weights(len(kinds) + 1, rng)
        encoded = [_encode_example(example, kinds) for example in examples]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1 if kinds else 0):
            batch = [
                encoded[i] for i in rng.integers(len(encoded), size=_TRAINING_WINDOWS)
            ]
            starts = rng.integers(
                [len(example) - _TRAINING_CHARS + 1 for example in batch]
            )
            char_ids, tags = np.stack(
                list(map(_extract_training_window, batch, starts))
            ).T
            grads = _compute_gradients(weights, char_ids, tags)
            grad_norm = (
                np.sqrt(sum(float(np.square(grad).sum()) for grad in grads)) + 1e-9
            )
            step_size = (
                learning_rate
                * min(1, 2 * (1 - step / steps))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, first_moment, second_moment in zip(
                weights, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad / grad_norm - first_moment)
                second_moment += 0.01 * (np.square(grad / grad_norm) - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return cls(kinds, weights)

    def tag(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Predict one tag per code point of each text, without truncation.

        Windows are decoded independently. Where the paths of adjacent windows disagree at their boundary,
        the whole run of conflicting windows is decoded again as a single sequence.
        """
        window_counts = np.array([-(-len(text) // STRIDE) for text in texts], np.int64)
        padded = (
            _encode_ascii(text).ljust(count * STRIDE + MARGIN, _PADDING)
            for text, count in zip(texts, window_counts)
        )
        char_ids = np.frombuffer(
            b"".join([_PADDING * MARGIN, *padded, _PADDING * (STRIDE + MARGIN)]),
            np.uint8,
        )
        index_in_text = concat_ranges(0 * window_counts, window_counts)
        starts = (
            np.repeat(
                lengths_to_offsets(window_counts * STRIDE + MARGIN)[:-1], window_counts
            )
            + index_in_text * STRIDE
        )
        windows = sliding_window_view(char_ids, STRIDE + 2 * MARGIN)

        paths = np.full((len(starts), STRIDE + 2 * MARGIN), OUTSIDE_TAG, np.uint8)
        for window_indices, scores in (
            self._contested_scores(windows, starts) if self.kinds else ()
        ):
            paths[window_indices] = best_paths(scores, self.weights.transitions).T
        tags = paths[:, MARGIN:-MARGIN].copy()
        for conflict_range in _find_conflicting_window_ranges(paths, index_in_text > 0):
            tags[conflict_range] = self._joint_path(
                windows, starts[conflict_range]
            ).reshape(-1, STRIDE)
        return [
            tags.ravel()[offset : offset + len(text)]
            for text, offset in zip(
                texts, lengths_to_offsets(window_counts * STRIDE).tolist()
            )
        ]

    def _scores(
        self, windows: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the emission scores (time, tag, window) of the windows at `starts`, in batches of bounded size."""
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            yield batch_slice, _tag_scores(self.weights, windows[starts[batch_slice]].T)

    def _contested_scores(
        self, windows: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[list[int], np.ndarray]]:
        """Yield the indices and scores of windows that may contain a span, rebatched for vectorized decoding."""
        window_indices, score_buffer = [], []
        for batch_slice, scores in self._scores(windows, starts):
            may_have_span = _may_contain_span(scores, self.weights.transitions)
            window_indices += (
                batch_slice.start + np.flatnonzero(may_have_span)
            ).tolist()
            score_buffer.append(scores.compress(may_have_span, axis=2))
            if len(window_indices) >= _WINDOWS_PER_BATCH:
                yield window_indices, np.concatenate(score_buffer, axis=2)
                window_indices, score_buffer = [], []
        if window_indices:
            yield window_indices, np.concatenate(score_buffer, axis=2)

    def _joint_path(self, windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Decode a single Viterbi path across the central regions of consecutive windows."""
        scores = np.concatenate(
            [
                batch_scores.transpose(2, 0, 1)
                for _, batch_scores in self._scores(windows, starts)
            ]
        )
        sequence_scores = np.concatenate(
            [scores[0, :MARGIN], *scores[:, MARGIN:-MARGIN], scores[-1, -MARGIN:]]
        )
        return best_paths(sequence_scores[:, :, None], self.weights.transitions)[
            MARGIN:-MARGIN
        ]


def best_paths(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi paths (time, window) for emission scores (time, tag, window)."""
    may_have_span = _may_contain_span(scores, transitions)
    # Unlike boolean indexing, `compress` keeps each time step contiguous in memory.
    path_scores = scores.compress(may_have_span, axis=2)
    for t in range(1, len(path_scores)):
        path_scores[t] += (path_scores[t - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    reversed_path = [path_scores[-1].argmax(axis=0)]
    for step_scores in path_scores[-2::-1]:
        reversed_path.append(
            (step_scores + transitions[:, reversed_path[-1]]).argmax(axis=0)
        )
    paths = np.full((len(scores), len(may_have_span)), OUTSIDE_TAG, np.uint8)
    paths[:, may_have_span] = reversed_path[::-1]
    return paths


def _may_contain_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for windows whose best path must be all `OUTSIDE_TAG`, as no run of other tags can improve on it.

    A run's upper bound uses the best tag and transition at each character, with no entry or exit score at window edges.
    """
    transition_gains = transitions.astype(float) - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    entry_gain = transition_gains[OUTSIDE_TAG, 1:].max()
    inside_gain = transition_gains[1:, 1:].max()
    exit_gain = transition_gains[1:, OUTSIDE_TAG].max()
    emission_gains = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE_TAG]
    end_prefix_sums = np.cumsum(emission_gains + inside_gain, axis=0)
    start_prefix_sums = end_prefix_sums - emission_gains
    start_prefix_sums[1:] -= entry_gain
    end_prefix_sums[:-1] += exit_gain
    return (end_prefix_sums >= np.minimum.accumulate(start_prefix_sums)).any(axis=0)


def _find_conflicting_window_ranges(
    paths: np.ndarray, is_continuation: np.ndarray
) -> Iterator[slice]:
    """Find the maximal ranges of windows in which each disagrees with the next on a tag adjacent to their boundary."""
    boundary = slice(MARGIN - 1, MARGIN + 1)
    has_conflict = is_continuation[1:] & (
        paths[:-1, STRIDE:][:, boundary] != paths[1:, boundary]
    ).any(axis=1)
    edges = np.flatnonzero(np.diff(has_conflict, prepend=False, append=False))
    return map(slice, edges[0::2], edges[1::2] + 1)


def _encode_ascii(text: str) -> bytes:
    return text.encode("ascii", "replace")


def _encode_example(example: LabelledText, kinds: Sequence[str]) -> np.ndarray:
    char_ids = np.frombuffer(
        (_PADDING + _encode_ascii(example.text) + _PADDING).ljust(
            _TRAINING_CHARS, _PADDING
        ),
        np.uint8,
    )
    tags = np.zeros_like(char_ids)
    for kind, start, end in example.spans:
        tags[start + 1 : end + 1] = kinds.index(kind) + 1
    return np.stack([char_ids, tags], axis=1)


def _extract_training_window(example: np.ndarray, start: int) -> np.ndarray:
    """Extract a window from an encoded example, masking short span fragments truncated by its edges.

    Such a fragment (e.g. the name in an address) looks like plain text and would train the model to tag false positives.
    """
    end = start + _TRAINING_CHARS
    window = example[start:end].copy()
    for edge_view, adjacent in (
        (window, example[:start][-1:]),
        (window[::-1], example[end:][:1]),
    ):
        if adjacent[:, 1].any():
            edge_view[: (edge_view[:MARGIN, 1] != adjacent[0, 1]).argmax()] = (
                _PADDING[0],
                OUTSIDE_TAG,
            )
    return window


def _init_weights(num_tags: int, rng: np.random.Generator) -> _Weights:
    """Initialize weights. Digits, lowercase and uppercase letters each get similar embeddings to aid generalization."""
    char_classes = [
        ord("0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c)
        for c in map(chr, range(128))
    ]
    embeddings = rng.normal(0, 1, (EMBEDDING, 128))[:, char_classes] + rng.normal(
        0, 0.05, (EMBEDDING, 128)
    )
    gate_weights = rng.normal(0, 0.2, (2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1))
    gate_weights[:, HIDDEN : 2 * HIDDEN, -1] += 0.75
    params = (
        embeddings,
        gate_weights,
        rng.normal(0, 0.2, (2, num_tags, HIDDEN)),
        np.eye(num_tags, 1),
        3 * np.eye(num_tags),
    )
    return _Weights(*(param.astype(np.float32) for param in params))


def _forward(weights: _Weights, char_ids: np.ndarray) -> _ForwardPass:
    """Compute emission scores for `char_ids` (time, window), saving gate activations and cell states for training."""
    seq_len, batch_size = char_ids.shape
    dtype = weights.gates.dtype
    inputs = np.empty((seq_len + 1, 2, HIDDEN + EMBEDDING + 1, batch_size), dtype)
    embedded = weights.embeddings.take(char_ids, axis=1).swapaxes(0, 1)
    inputs[:-1, 0, HIDDEN:-1], inputs[:-1, 1, HIDDEN:-1] = embedded, embedded[::-1]
    inputs[0, :, :HIDDEN], inputs[:, :, -1] = 0, 1
    gates = np.empty((seq_len, 2, 4, HIDDEN, batch_size), dtype)
    cells = np.zeros((seq_len + 1, 2, HIDDEN, batch_size), dtype)
    for t, (gate, prev_cell, cell) in enumerate(zip(gates, cells, cells[1:])):
        np.matmul(weights.gates, inputs[t], out=gate.reshape(2, 4 * HIDDEN, batch_size))
        np.tanh(gate, out=gate)
        # A sigmoid is a scaled and shifted tanh, so one tanh call covers all four activations.
        sigmoid_gates = gate[:, :3]
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        np.multiply(gate[:, 1], prev_cell, out=cell)
        cell += gate[:, 0] * gate[:, 3]
        np.multiply(gate[:, 2], np.tanh(cell), out=inputs[t + 1, :, :HIDDEN])
    projected = weights.readout @ inputs[1:, :, :HIDDEN]
    return _ForwardPass(
        projected[:, 0] + projected[::-1, 1] + weights.bias, inputs, gates, cells
    )


def _tag_scores(weights: _Weights, char_ids: np.ndarray) -> np.ndarray:
    """Compute only the scores of `_forward`, reusing single-step buffers that stay in the CPU cache.

    The buffers have shape (feature, direction, window), so each gate is contiguous in memory.
    For a pre-activation z and d = 1 + exp(-2z), a sigmoid gate is 1 / d and the cell candidate is 2 / d - 1.
    """
    batch_size = char_ids.shape[1]
    dtype = weights.gates.dtype
    gate_weights, num_squarings = _scale_gate_weights(weights)
    embeddings = weights.embeddings.T.copy()
    state = np.zeros((HIDDEN + EMBEDDING + 1, 2, batch_size), dtype)
    state[-1] = 1
    hidden = state[:HIDDEN]
    embedded = state[HIDDEN:-1].transpose(1, 2, 0)
    preactivations, denominators = np.empty((2, 4 * HIDDEN, 2, batch_size), dtype)
    input_denom, forget_denom, output_denom, candidate = np.split(denominators, 4)
    cell = np.zeros_like(hidden)
    projected = np.empty((len(char_ids), 2, len(weights.bias), batch_size), dtype)
    # Overflow is harmless: an infinite denominator gives a gate value of 0.
    with np.errstate(over="ignore", under="ignore"):
        for t, step_char_ids in enumerate(np.stack([char_ids, char_ids[::-1]], axis=1)):
            embedded[:] = embeddings.take(step_char_ids, axis=0)
            np.matmul(
                gate_weights, state.swapaxes(0, 1), out=preactivations.swapaxes(0, 1)
            )
            _compute_sigmoid_denominators(
                preactivations, num_squarings, out=denominators
            )
            np.divide(2, candidate, out=candidate)
            candidate -= 1
            cell /= forget_denom
            cell += np.divide(candidate, input_denom, out=candidate)
            np.divide(np.tanh(cell, out=hidden), output_denom, out=hidden)
            np.matmul(weights.readout, hidden.swapaxes(0, 1), out=projected[t])
    scores = projected[:, 0] + projected[::-1, 1]
    scores += weights.bias
    return scores


def _scale_gate_weights(weights: _Weights) -> tuple[np.ndarray, int]:
    """Return gate weights rescaled to produce (1 + y) / _CUBIC_SCALE for y = -2z / 2^n, and an n such that y >= -2."""
    gate_weights = weights.gates.astype(float)
    char_contributions = gate_weights[:, :, HIDDEN:-1] @ weights.embeddings
    upper_bounds = (
        np.abs(gate_weights[:, :, :HIDDEN]).sum(axis=2)
        + char_contributions.max(axis=2)
        + gate_weights[:, :, -1]
    )
    num_squarings = max(_MIN_SQUARINGS, int(upper_bounds.max()).bit_length())
    gate_weights *= -2 / 2**num_squarings
    gate_weights[:, :, -1] += 1
    return (gate_weights / _CUBIC_SCALE).astype(weights.gates.dtype), num_squarings


def _compute_sigmoid_denominators(
    preactivations: np.ndarray, num_squarings: int, out: np.ndarray
) -> None:
    """Approximate 1 + exp(-2z) by repeatedly squaring 1 + y + y^2 / 2 + y^3 / 6.

    `preactivations` must be computed with the weights from `_scale_gate_weights`.
    On CPUs with narrow SIMD registers, these few adds and multiplies are much faster than `np.exp` or `np.tanh`.
    """
    np.square(preactivations, out=out)
    out += _CUBIC_SCALE / 2
    out *= preactivations
    out += 1 / 3
    for _ in range(num_squarings):
        np.square(out, out=out)
    out += 1


def _compute_crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using the forward-backward algorithm."""
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    alpha = exp_emissions.copy()
    beta = exp_emissions.copy()
    for t in range(1, len(scores)):
        alpha[t] *= exp_transitions.T @ (alpha[t - 1] / alpha[t - 1].sum(axis=0))
        beta[-t - 1] *= exp_transitions @ (beta[-t] / beta[-t].sum(axis=0))
    marginals = alpha.copy()
    marginals[:-1] *= exp_transitions @ beta[1:]
    normalizers = marginals.sum(axis=1, keepdims=True)
    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)

    def count_transitions(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (source[:-1] @ target[1:].swapaxes(1, 2)).sum(axis=0)

    grad_transitions = exp_transitions * count_transitions(
        alpha / normalizers, beta
    ) - count_transitions(observed, observed)
    return (marginals / normalizers - observed).astype(
        scores.dtype
    ), grad_transitions.astype(scores.dtype)


def _compute_gradients(
    weights: _Weights, char_ids: np.ndarray, tags: np.ndarray
) -> _Weights:
    """Compute the gradient of the negative log-likelihood using backpropagation through time."""
    scores, inputs, gates, cells = _forward(weights, char_ids)
    grad_scores, grad_transitions = _compute_crf_gradients(
        scores, weights.transitions, tags
    )
    grad_projected = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_outputs = weights.readout.swapaxes(1, 2) @ grad_projected

    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    tanh_cells = np.tanh(cells[1:])
    dhidden_dcell = output_gate * (1 - tanh_cells**2)
    grad_gates = np.stack(
        [candidate, cells[:-1], tanh_cells, input_gate * (1 - candidate**2)], axis=2
    )
    grad_gates[:, :, :3] *= 2 * gates[:, :, :3] * (1 - gates[:, :, :3])
    grad_gates_flat = grad_gates.reshape(len(scores), 2, 4 * HIDDEN, -1)
    recurrent_weights = np.ascontiguousarray(
        weights.gates[:, :, :HIDDEN].swapaxes(1, 2)
    )
    grad_cell = grad_recurrent = 0
    for t in reversed(range(len(scores))):
        grad_hidden = grad_outputs[t] + grad_recurrent
        grad_cell = grad_cell + grad_hidden * dhidden_dcell[t]
        grad_gates[t, :, :2] *= grad_cell[:, None]
        grad_gates[t, :, 2] *= grad_hidden
        grad_gates[t, :, 3] *= grad_cell
        grad_recurrent = recurrent_weights @ grad_gates_flat[t]
        grad_cell = grad_cell * forget_gate[t]

    grad_embedded = weights.gates[:, :, HIDDEN:-1].swapaxes(1, 2) @ grad_gates_flat
    grad_embedded = (grad_embedded[:, 0] + grad_embedded[::-1, 1]).swapaxes(0, 1)
    return _Weights(
        np.stack(
            [np.bincount(char_ids.ravel(), row.ravel(), 128) for row in grad_embedded]
        ),
        (grad_gates_flat @ inputs[:-1].swapaxes(2, 3)).sum(axis=0),
        (grad_projected @ inputs[1:, :, :HIDDEN].swapaxes(2, 3)).sum(axis=0),
        grad_scores.sum(axis=(0, 2))[:, None],
        grad_transitions,
    )
