"""Vectorised Simple-8b encoding and decoding of token ids.

The top four bits of each 64-bit word hold a selector, which gives the number and width of the
slots in the other 60 bits, least significant slot first. An all-ones slot is an escape marker: its
id is the next entry in a separate escape array, so one large id need not widen adjacent slots.
Words never cross block boundaries, and an offset table allows random access to any block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tercet.llm.batches import lengths_to_offsets
from tercet.llm.tokenizing import TOKEN_ID_DTYPE

# Slots per word and bits per slot for each of the 16 selectors. The first two encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
PAYLOAD_BITS = 60
BLOCK_IDS = 1024

_BIT_MASKS = (1 << BITS) - 1
_OVERFLOW_THRESHOLDS = np.maximum(_BIT_MASKS, 1)


def _bit_shifts(selector: int) -> np.ndarray:
    return np.arange(SLOTS[selector], dtype=np.uint64)[:, None] * BITS[selector]


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """Choose the selector that minimises bits per id for a word starting at each position.

    Compares the densest selector with no escapes against the densest with at most one.
    """
    n_ids = len(ids)
    remaining = np.resize(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), n_ids)
    no_escape = np.full(n_ids, len(SLOTS) - 1, np.uint8)
    with_escape = no_escape.copy()
    # The uint8 prefix sum wraps around, but differences over at most 240 ids are still exact.
    overflow_cumsum = np.zeros(n_ids + 1, np.uint8)
    for selector in reversed(range(len(SLOTS) - 1)):
        n_slots = int(SLOTS[selector])
        np.cumsum(
            ids >= int(_OVERFLOW_THRESHOLDS[selector]),
            dtype=np.uint8,
            out=overflow_cumsum[1:],
        )
        overflows = overflow_cumsum[n_slots:] - overflow_cumsum[:-n_slots]
        fits = (remaining[: len(overflows)] >= n_slots) & (
            overflows <= int(BITS[selector] > 0)
        )
        if not fits.any():
            break
        # If a selector fits, so do all sparser ones, so counting the fits gives the densest.
        with_escape[: len(overflows)] -= fits
        no_escape[: len(overflows)] -= fits & (overflows == 0)
    escape_bits = 8 * choose_escape_dtype(ids).itemsize
    use_escape = (64 + escape_bits) * SLOTS[:, None] < 64 * SLOTS[None, :]
    return np.where(
        use_escape.ravel()[no_escape * len(SLOTS) + with_escape], with_escape, no_escape
    )


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, advancing through all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def choose_escape_dtype(ids: np.ndarray) -> np.dtype:
    """Return the escape array dtype: uint16 if all ids fit, otherwise uint32."""
    return np.dtype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")


def _decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(SLOTS[selectors])
    ids = np.zeros(offsets[-1], TOKEN_ID_DTYPE)
    is_escaped = np.zeros(offsets[-1], bool)
    for selector in np.flatnonzero(BITS):
        word_indices = np.flatnonzero(selectors == selector)
        positions = offsets[word_indices] + np.arange(SLOTS[selector])[:, None]
        slots = words[word_indices] >> _bit_shifts(selector) & _BIT_MASKS[selector]
        ids[positions] = slots
        is_escaped[positions[slots == _BIT_MASKS[selector]]] = True
    ids[is_escaped] = escapes
    return ids


@dataclass(frozen=True, eq=False)
class CodedIds:
    """Simple-8b encoded token ids.

    ``offsets`` holds the id, word and escape offsets of each block, followed by a row of totals.
    """

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return int(self.offsets[-1, 0])

    @classmethod
    def encode(cls, ids: np.ndarray) -> "CodedIds":
        best_selectors = _choose_selectors(ids)
        starts = _find_word_starts(best_selectors)
        selectors = best_selectors[starts]
        words = selectors.astype(np.uint64) << PAYLOAD_BITS
        is_escaped = np.zeros(len(ids), bool)
        for selector in np.flatnonzero(BITS):
            word_indices = np.flatnonzero(selectors == selector)
            positions = starts[word_indices] + np.arange(SLOTS[selector])[:, None]
            slots = np.minimum(ids[positions], _BIT_MASKS[selector])
            is_escaped[positions[slots == _BIT_MASKS[selector]]] = True
            words[word_indices] |= np.bitwise_or.reduce(slots << _bit_shifts(selector))
        escape_positions = np.flatnonzero(is_escaped)
        id_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
        offsets = [
            id_offsets,
            np.searchsorted(starts, id_offsets),
            np.searchsorted(escape_positions, id_offsets),
        ]
        return cls(words, ids[escape_positions], np.column_stack(offsets))

    @classmethod
    def concatenate(cls, parts: Sequence["CodedIds"]) -> "CodedIds":
        block_sizes = [np.diff(part.offsets, axis=0) for part in parts]
        return cls(
            np.concatenate([part.words for part in parts]),
            np.concatenate([part.escapes for part in parts]),
            np.cumsum(np.concatenate([[[0, 0, 0]], *block_sizes]), axis=0),
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the blocks that overlap the range."""
        id_offsets = self.offsets[:, 0]
        lower = self.offsets[np.searchsorted(id_offsets, start, "right") - 1]
        upper = self.offsets[np.searchsorted(id_offsets, stop)]
        ids = _decode(
            self.words[lower[1] : upper[1]], self.escapes[lower[2] : upper[2]]
        )
        return ids[start - lower[0] : stop - lower[0]]
