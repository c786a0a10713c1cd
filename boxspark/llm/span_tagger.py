"""Span tagging with a character-level BiLSTM-CRF.

Tags follow the BIO scheme: each span kind has a begin tag and an inside tag. The network scores a
text in overlapping windows, and each character takes its scores from the window that gives it
``CONTEXT`` characters on either side. Viterbi decoding then runs over the whole text, so spans that
cross a window boundary are neither split nor duplicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from boxspark.llm import arrays
from boxspark.llm.bilstm import Network
from boxspark.llm.chain_crf import (
    OUTSIDE,
    viterbi_decode,
    outside_margin_gradient,
    likelihood_gradients,
    may_be_inside,
)
from boxspark.llm.descent import adam

WINDOW = 1024
CONTEXT = 48
WINDOWS_PER_BATCH = 256

# ASCII characters map to their code points; all other characters map to this symbol.
_NON_ASCII_SYMBOL = 128


class Span(NamedTuple):
    """A labelled span covering code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanTagger:
    kinds: tuple[str, ...]
    network: Network
    transitions: np.ndarray

    def find(self, texts: Sequence[str], window: int = WINDOW) -> list[list[Span]]:
        """Return each text's spans, sorted by start offset. Texts are tagged independently."""
        symbols = _encode_symbols("".join(texts))
        offsets = arrays.lengths_to_offsets(list(map(len, texts)))
        positions, scores = self._doubtful(symbols, offsets, window)
        doc_indices = offsets.searchsorted(positions, "right") - 1
        # Adding the document index leaves a gap between texts, so no chain crosses a text boundary.
        is_chain_start = np.diff(positions + doc_indices, prepend=-2) != 1
        chain_offsets = np.append(np.flatnonzero(is_chain_start), len(positions))
        tags = viterbi_decode(scores, chain_offsets, self.transitions)

        kind_ids = (tags + 1) // 2
        run_starts = np.flatnonzero(
            is_chain_start | (tags % 2 == 1) | (np.diff(kind_ids, prepend=0) != 0)
        )
        is_span = tags[run_starts] != OUTSIDE
        lengths = np.diff(run_starts, append=len(tags))
        spans_by_doc = [[] for _ in texts]
        for run_start, length in zip(run_starts[is_span], lengths[is_span]):
            start = int(positions[run_start] - offsets[doc_indices[run_start]])
            span = Span(self.kinds[kind_ids[run_start] - 1], start, start + int(length))
            spans_by_doc[doc_indices[run_start]].append(span)
        return spans_by_doc

    def _doubtful(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score all characters and return positions and scores for those that may be in a span."""
        # Split each text into evenly sized windows, and batch windows of similar length together.
        lengths = np.diff(offsets)
        n_windows = -(-lengths // (window - 2 * CONTEXT))
        doc_indices = np.repeat(np.arange(len(lengths)), n_windows)
        strides = -(-lengths[doc_indices] // n_windows[doc_indices])
        starts = (
            offsets[doc_indices]
            + arrays.concat_ranges(np.zeros_like(n_windows), n_windows) * strides
        )
        lows = np.maximum(starts - CONTEXT, offsets[doc_indices])
        highs = np.minimum(starts + strides + CONTEXT, offsets[doc_indices + 1])

        positions = [np.empty(0, np.int64)]
        scores = [np.empty((0, len(self.transitions)), "f4")]
        length_order = np.argsort(highs - lows)
        for batch_start in range(0, len(length_order), WINDOWS_PER_BATCH):
            batch = length_order[batch_start : batch_start + WINDOWS_PER_BATCH]
            sizes = highs[batch] - lows[batch]
            indices = lows[batch] + np.arange(sizes.max())[:, None]
            emissions = self.network.scores(symbols.take(indices, mode="clip"), sizes)
            in_core = (indices >= starts[batch]) & (
                indices < np.minimum(starts + strides, highs)[batch]
            )
            timesteps, columns = np.nonzero(
                in_core & may_be_inside(emissions, self.transitions)
            )
            positions.append(indices[timesteps, columns])
            scores.append(emissions[timesteps, :, columns])
        positions = np.concatenate(positions)
        order = positions.argsort()
        return positions[order], np.concatenate(scores)[order]


def fit_tagger(
    examples: Sequence[Example],
    steps: int = 700,
    hidden_size: int = 16,
    width: int = 8,
    seed: int = 0,
) -> SpanTagger:
    """Jointly train the network and CRF transitions on random crops, half sampled around spans."""
    crop_size = 72
    batch_size = 32
    rng = np.random.default_rng(seed)
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    symbols = _encode_symbols("\n".join(text for text, _ in examples).ljust(crop_size))
    tags = np.zeros(len(symbols), np.int8)
    offsets = arrays.lengths_to_offsets([len(text) + 1 for text, _ in examples])
    for (text, spans), offset in zip(examples, offsets):
        text_tags = tags[offset : offset + len(text)]
        for kind, start, end in spans:
            text_tags[start:end] = 2 * kinds.index(kind) + 2
            text_tags[start:end][:1] -= 1

    # Like a full text, a crop should not start or end in the middle of a span.
    can_split = np.append((tags % 2 == 1) | (tags == OUTSIDE), True)
    crop_starts = np.flatnonzero(can_split[:-crop_size] & can_split[crop_size:])
    crop_starts = (
        crop_starts if len(crop_starts) else np.arange(len(symbols) - crop_size + 1)
    )
    tagged_cumsum = arrays.lengths_to_offsets(tags != OUTSIDE)
    positive_starts = crop_starts[
        tagged_cumsum[crop_starts + crop_size] > tagged_cumsum[crop_starts]
    ]
    pools = [crop_starts, positive_starts if len(positive_starts) else crop_starts]

    n_tags = 2 * len(kinds) + 1
    network = Network.untrained(_NON_ASCII_SYMBOL + 1, n_tags, width, hidden_size, rng)
    # Use one initial embedding per character class, so rare characters behave like their class.
    for char_class in (
        b"0123456789",
        bytes(range(65, 91)),
        bytes([*range(97, 123), _NON_ASCII_SYMBOL]),
    ):
        symbol_ids = list(char_class)
        network.embedding[:, symbol_ids] = 2 * network.embedding[:, symbol_ids[:1]]
    transitions = np.zeros((n_tags, n_tags), np.float32)

    def compute_gradients() -> list[np.ndarray]:
        starts = np.concatenate([rng.choice(pool, batch_size // 2) for pool in pools])
        indices = starts + np.arange(crop_size)[:, None]
        scores, backward = network.differentiate(symbols[indices])
        score_grad, transition_grad = likelihood_gradients(
            scores, transitions, tags[indices]
        )
        score_grad += 0.5 * outside_margin_gradient(scores, transitions, tags[indices])
        return [
            *backward(score_grad / batch_size),
            transition_grad / batch_size + 0.01 * transitions,
        ]

    adam([*network, transitions], compute_gradients, steps, rate=0.03)
    return SpanTagger(kinds, network, transitions)


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(code_points, _NON_ASCII_SYMBOL).astype(np.uint8)
