"""A character-level bidirectional LSTM with CRF transitions, in NumPy. Tag 0 means "outside any span".

Windows are batched along the last axis of every array, so one matrix product per time step processes hundreds of them.
Training stores all steps, with shape (time, direction, feature, window). Inference stores only the current step, which
fits in the CPU cache.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from liftline.llm.arrays import (
    aligned_zeros,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from liftline.llm.text import Texts

WINDOW, MARGIN, WINDOWS_AT_ONCE = 512, 32, 960
N_SYMBOLS, PADDING = 129, ord("\n")


def _byte_to_symbol(byte: int) -> int:
    """Map a byte to its input symbol.

    Digits, line breaks, control characters and non-ASCII bytes each share one symbol. Other bytes map to themselves.
    """
    if byte >= 128:
        return 128
    if chr(byte).isdigit():
        return ord("0")
    return PADDING if byte in b"\r\n" else byte if chr(byte).isprintable() else ord(" ")


_SYMBOLS = bytes(map(_byte_to_symbol, range(256)))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_symbols(utf8: bytes) -> np.ndarray:
    """Encode UTF-8 bytes as one input symbol per code point."""
    return np.frombuffer(utf8.translate(_SYMBOLS, _CONTINUATION_BYTES), np.uint8)


class Tagger(NamedTuple):
    """BiLSTM-CRF weights. The rows of ``cells`` are ordered: input gate, forget gate, output gate, cell candidate."""

    embeddings: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_tags: int, n_hidden: int, n_embed: int, random: np.random.Generator
    ) -> Tagger:
        """Initialise the weights. Same-case letters get similar embeddings, so rare letters behave like common ones."""
        embeddings = random.normal(size=(n_embed, N_SYMBOLS))
        for letters in (
            [*range(ord("a"), ord("z") + 1), 128],
            list(range(ord("A"), ord("Z") + 1)),
        ):
            embeddings[:, letters] = 0.1 * embeddings[:, letters] + 0.5 * random.normal(
                size=(n_embed, 1)
            )
        cells = random.normal(
            0,
            0.5 / np.sqrt(n_embed + n_hidden),
            (2, 4 * n_hidden, n_embed + n_hidden + 1),
        )
        cells[:, n_hidden : 2 * n_hidden, -1] = 1
        readout = random.normal(0, 0.1, (2, n_tags, n_hidden + 1))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (embeddings, cells, readout, np.eye(n_tags))
            )
        )

    def _unroll(self, symbols: np.ndarray) -> tuple[np.ndarray, list]:
        """Run the forward pass, returning each step's state and its gate and cell activations for backpropagation.

        A state concatenates the symbol's embedding, the previous hidden state and a constant 1 for the bias.
        """
        (steps, n_windows), n_embed, n_hidden = (
            symbols.shape,
            len(self.embeddings),
            self.cells.shape[1] // 4,
        )
        states = np.empty(
            (steps + 1, 2, n_embed + n_hidden + 1, n_windows), self.cells.dtype
        )
        embedded = self.embeddings.take(symbols, axis=1).transpose(1, 0, 2)
        states[:-1, 0, :n_embed], states[:-1, 1, :n_embed] = embedded, embedded[::-1]
        states[0, :, n_embed:], states[:, :, -1] = 0, 1
        cell = np.zeros((2, n_hidden, n_windows), self.cells.dtype)
        activations = []
        for step in range(steps):
            gates = np.tanh(self.cells @ states[step]).reshape(
                2, 4, n_hidden, n_windows
            )
            sigmoids = gates[:, :3]
            sigmoids *= 0.5
            sigmoids += 0.5
            prev_cell = cell
            cell = gates[:, 1] * cell + gates[:, 0] * gates[:, 3]
            tanh_cell = np.tanh(cell)
            np.multiply(gates[:, 2], tanh_cell, out=states[step + 1, :, n_embed:-1])
            activations.append((gates, prev_cell, tanh_cell))
        return states, activations

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        outputs = states[1:, :, len(self.embeddings) :]
        return self.readout[0] @ outputs[:, 0] + self.readout[1] @ outputs[::-1, 1]

    def _sweep(self, direction: int, symbols: np.ndarray, scores: np.ndarray) -> None:
        """Run one LSTM direction over ``symbols``, adding the last ``len(scores)`` outputs to ``scores`` in place.

        A gate is (1 + tanh) / 2. The output gate's factor of 1/2 is folded into the weights that read the hidden state.
        """
        n_embed = len(self.embeddings)
        n_hidden = self.cells.shape[1] // 4
        n_windows = symbols.shape[1]
        cells = self.cells[direction].copy()
        readout = self.readout[direction].copy()
        cells[:, n_embed:-1] /= 2
        readout[:, :-1] /= 2
        state, buffer = (
            aligned_zeros((n, n_windows), cells.dtype)
            for n in (n_embed + n_hidden + 1, 5 * n_hidden)
        )
        state[-1] = 1
        embedded = state[:n_embed]
        doubled_hidden = state[n_embed:-1]
        readout_input = state[n_embed:]
        in_gate, forget_gate, out_gate, candidate, cell = np.split(buffer, 5)
        gates = buffer[: 4 * n_hidden]
        sigmoids = buffer[: 3 * n_hidden]
        in_and_forget_gates = buffer[: 2 * n_hidden]
        candidate_and_cell = buffer[3 * n_hidden :]
        for step, step_symbols in enumerate(symbols, len(scores) - len(symbols)):
            self.embeddings.take(step_symbols, axis=1, out=embedded, mode="wrap")
            np.tanh(np.matmul(cells, state, out=gates), out=gates)
            sigmoids += 1
            in_and_forget_gates *= candidate_and_cell
            np.add(in_gate, forget_gate, out=cell)
            cell *= 0.5
            np.multiply(out_gate, np.tanh(cell, out=candidate), out=doubled_hidden)
            if step >= 0:
                scores[step] += readout @ readout_input

    def emissions(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Compute (time, tag, window) scores from (time, window) symbols, omitting ``margin`` steps at each end."""
        steps, n_windows = symbols.shape
        scores = np.zeros(
            (steps - 2 * margin, len(self.transitions), n_windows), self.cells.dtype
        )
        self._sweep(0, symbols[: steps - margin], scores)
        self._sweep(1, symbols[margin:][::-1], scores[::-1])
        return scores

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> Tagger:
        """Compute the gradient of the loss, summed over the windows.

        The loss is the CRF negative log-likelihood plus per-character cross-entropy. The second term makes the model
        confident on plain text without relying on the transitions, which keeps decoding cheap.
        """
        (states, activations), n_embed = self._unroll(symbols), len(self.embeddings)
        d_emissions, d_transitions = _loss_gradient(
            self._read_out(states), self.transitions, tags
        )
        d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_readout = (d_emissions @ states[1:, :, n_embed:].swapaxes(2, 3)).sum(axis=0)
        d_outputs = self.readout[:, :, :-1].swapaxes(1, 2) @ d_emissions

        gates, prev_cell, tanh_cell = (
            np.stack(values) for values in zip(*activations, strict=True)
        )
        in_gate, forget_gate, out_gate, candidate = gates.transpose(2, 0, 1, 3, 4)
        d_gates = np.stack(
            [candidate, prev_cell, tanh_cell, in_gate * (1 - candidate**2)], axis=2
        )
        d_gates[:, :, :3] *= 2 * gates[:, :, :3] * (1 - gates[:, :, :3])
        dh_dc = out_gate * (1 - tanh_cell**2)
        recurrent_weights = self.cells[:, :, n_embed:-1].swapaxes(1, 2).copy()
        d_gates_flat = d_gates.reshape(len(activations), 2, -1, symbols.shape[1])
        d_hidden = d_cell = 0
        for step in reversed(range(len(activations))):
            d_hidden = d_hidden + d_outputs[step]
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_hidden = recurrent_weights @ d_gates_flat[step]
            d_cell = d_cell * forget_gate[step]

        d_inputs = self.cells[:, :, :n_embed].swapaxes(1, 2) @ d_gates_flat
        d_inputs = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        d_embeddings = np.stack(
            [np.bincount(symbols.ravel(), row.ravel(), N_SYMBOLS) for row in d_inputs]
        )
        return Tagger(
            d_embeddings,
            (d_gates_flat @ states[:-1].swapaxes(2, 3)).sum(axis=0),
            d_readout,
            d_transitions,
        )

    def find_spans(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, tag, start and exclusive end (in code points) of each span on the Viterbi paths.

        A span is a run of tagged characters. It takes their majority tag, so an uncertain type does not split a value.
        """
        batch = Texts.of(texts)
        (lengths,) = batch.code_points(np.arange(len(batch)), batch.bounds[1:])
        offsets = lengths_to_offsets(lengths)
        positions, emissions = self._contested(
            encode_symbols(batch.raw), offsets[:-1], lengths - 1
        )
        tags = decode_tags(emissions, self.transitions, _find_run_starts(positions))

        positions = positions[tags > 0]
        tags = tags[tags > 0]
        run_starts = _find_run_starts(positions)
        votes = np.add.reduceat(
            np.eye(len(self.transitions), dtype=np.int32)[tags], run_starts
        )
        text_ids = np.searchsorted(offsets, positions[run_starts], "right") - 1
        starts = positions[run_starts] - offsets[text_ids]
        return text_ids, votes.argmax(axis=1), starts, starts + votes.sum(axis=1)

    def _contested(
        self, symbols: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate positions where the Viterbi path could have a nonzero tag, and their emissions.

        The network processes every character, in windows that overlap by two margins. Each character's emissions come
        from the window where it has a margin of context on both sides, which gives one sequence per text. Where tag 0
        leads by more than any two transitions can offset, the best path must use it. The segments between such
        positions are independent, so decoding only those is equivalent to running Viterbi over the whole text.
        """
        stride = WINDOW - 2 * MARGIN
        window_counts = -(-sizes // stride)
        ids = lengths_to_segment_ids(window_counts)
        consumed = concat_ranges(0, window_counts) * stride
        starts = offsets[ids] + consumed
        remaining = sizes[ids] - consumed
        rel_pos = np.arange(WINDOW)[:, None] - MARGIN
        windows = sliding_window_view(np.pad(symbols, (MARGIN, WINDOW)), WINDOW)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        positions = [np.zeros(0, np.int64)]
        emissions = [np.zeros((0, len(transitions)), transitions.dtype)]
        for batch in _split_aligned_batches(len(ids)):
            in_text = (rel_pos >= -consumed[batch]) & (rel_pos < remaining[batch])
            scores = self.emissions(
                np.where(in_text, windows[starts[batch]].T, PADDING), MARGIN
            )
            is_candidate = np.zeros((stride, in_text.shape[1]), bool)
            for tag in range(1, len(transitions)):
                is_candidate |= scores[:, tag] + max_gain[tag] >= scores[:, 0]
            window, step = np.divmod(
                np.flatnonzero((is_candidate & in_text[MARGIN:-MARGIN]).T), stride
            )
            positions.append(starts[batch][window] + step)
            emissions.append(scores[step, :, window])
        return np.concatenate(positions), np.concatenate(emissions)


def _split_aligned_batches(n_windows: int) -> list[slice]:
    """Split windows into the fewest similar-sized batches, rounded up to a multiple of 16 so rows fill cache lines."""
    batch_size = 16 * (n_windows // (n_windows // WINDOWS_AT_ONCE + 1) // 16 + 1)
    return [
        slice(start, start + batch_size) for start in range(0, n_windows, batch_size)
    ]


def _find_run_starts(positions: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(positions, prepend=-2) > 1)


def _loss_gradient(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts with the scaled forward-backward algorithm."""
    probs = np.exp(np.maximum(emissions - emissions.max(axis=1, keepdims=True), -30))
    exp_trans = np.exp(transitions)
    probs /= probs.sum(axis=1, keepdims=True)
    forward = probs.copy()
    backward = np.ones_like(probs)
    scaled = probs.copy()
    for step in range(1, len(probs)):
        predicted = exp_trans.T @ forward[step - 1]
        scaled[step] /= (predicted * probs[step]).sum(axis=0)
        forward[step] = predicted * scaled[step]
    for step in reversed(range(1, len(probs))):
        backward[step - 1] = exp_trans @ (scaled[step] * backward[step])

    observed_tags = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(
        probs.dtype
    )
    expected_transitions = exp_trans * (
        forward[:-1] @ (scaled * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    observed_transitions = (observed_tags[:-1] @ observed_tags[1:].swapaxes(1, 2)).sum(
        axis=0
    )
    return (
        forward * backward + probs - 2 * observed_tags,
        expected_transitions - observed_transitions,
    )


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, segment_starts: np.ndarray
) -> np.ndarray:
    """Find the best path through each segment, vectorising each time step across all segments."""
    lengths = np.diff(segment_starts, append=len(scores))
    starts_by_length = segment_starts[np.argsort(-lengths)]
    path_scores = scores.astype(np.float64)
    n_active = np.searchsorted(np.sort(-lengths), -np.arange(lengths.max(initial=0)))
    for step in range(1, len(n_active)):
        rows = starts_by_length[: n_active[step]] + step
        path_scores[rows] += (path_scores[rows - 1, :, None] + transitions).max(axis=1)
    tags = path_scores.argmax(axis=1)
    for step in reversed(range(1, len(n_active))):
        rows = starts_by_length[: n_active[step]] + step
        tags[rows - 1] = (path_scores[rows - 1] + transitions.T[tags[rows]]).argmax(
            axis=1
        )
    return tags


def decode_tags(
    emissions: np.ndarray, transitions: np.ndarray, segment_starts: np.ndarray
) -> np.ndarray:
    """Decode the consecutive segments that begin at ``segment_starts``, assuming tag 0 before and after each.

    A tag that leads by more than two transitions can offset is fixed up front. Viterbi runs only on the ambiguous rows
    in between, so even a megabyte of key material takes few steps.
    """
    tags = emissions.argmax(axis=1)
    top_two = np.sort(emissions, axis=1)[:, -2:]
    prev_tags = np.roll(tags, 1)
    next_tags = np.roll(tags, -1)
    prev_tags[segment_starts] = next_tags[segment_starts - 1] = 0
    ambiguous_rows = np.flatnonzero(
        top_two[:, 1] - top_two[:, 0] <= 2 * np.ptp(transitions)
    )
    is_run_start = (np.diff(ambiguous_rows, prepend=-2) > 1) | np.isin(
        ambiguous_rows, segment_starts
    )
    is_run_end = np.roll(is_run_start, -1)
    scores = emissions[ambiguous_rows]
    scores[is_run_start] += transitions[prev_tags[ambiguous_rows[is_run_start]]]
    scores[is_run_end] += transitions.T[next_tags[ambiguous_rows[is_run_end]]]
    tags[ambiguous_rows] = _viterbi(scores, transitions, np.flatnonzero(is_run_start))
    return tags


def train(
    tagger: Tagger,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> Tagger:
    """Train with Adam on ``steps`` (symbols, tags) batches, using gradient clipping and learning rate decay to zero."""
    params = [param.copy() for param in tagger]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    # A lower learning rate keeps the transitions small relative to the emissions, so few characters need decoding.
    lr_scales = Tagger(embeddings=2.0, cells=1.0, readout=2.0, transitions=0.1)
    for step, (symbols, tags) in zip(range(1, steps + 1), batches, strict=False):
        grads = Tagger(*params).gradient(symbols, tags)
        grad_scale = 1 / max(
            np.sqrt(sum((grad**2).sum() for grad in grads)), 0.3 * tags.size
        )
        step_size = (
            lr
            * min(1.0, 2 - 2 * (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, m, v, grad, lr_scale in zip(
            params, first_moments, second_moments, grads, lr_scales, strict=True
        ):
            m += 0.1 * (grad_scale * grad - m)
            v += 0.01 * ((grad_scale * grad) ** 2 - v)
            param -= lr_scale * step_size * m / (np.sqrt(v) + 1e-6)
    return Tagger(*params)
