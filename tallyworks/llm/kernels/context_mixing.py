"""Context-mixing model that predicts text bit by bit from hashed contexts.

Each byte is encoded as one to three nibbles, with frequent bytes taking one. Each context of
preceding bytes hashes to a slot of 16 cells, one per nibble value, and the slot's counts predict
each of the nibble's four bits. Slot ids are wide enough to make collisions negligible, and only
observed cells are stored.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyworks.llm.kernels.numbering import KeyIndexer
from tallyworks.llm.kernels.texts import SPACE, slice_by_size, text_bytes, text_sizes

SLOT_CELLS = 16
# Bits left in a positive int64 after reserving four for the nibble.
SLOT_BITS = 59
# End-of-text marker. This byte never occurs in valid UTF-8.
END = 0xFF
# Context lengths in bytes. The current word prefix is one additional context.
ORDERS = (2, 3, 4)
N_CONTEXTS = len(ORDERS) + 1
LOGIT_SCALE = 14
MIXER_RATE, REFINER_RATE = 0.25, 1.0
# Added to a block's nibble count when averaging gradients, to keep early steps small.
DAMPING = 64
MAX_STEP = 0.25
N_LEVELS = 8
N_GATES = 1 << N_CONTEXTS
FIRST_BLOCK, LARGEST_BLOCK = 128, 2048

_LOWER_CASE = bytes(range(256)).lower()
_HISTORY_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_CHUNK = 1 << 18
_KEYS_AT_ONCE = 1 << 16
_PRIOR = 0.4
_MAX_LOGIT = 20
_TRUSTED_COUNT = 8
_BITS = np.arange(4)


def nibble_codes(byte_counts: np.ndarray) -> np.ndarray:
    """Return the prefixes (up to three) of each byte's nibble code as integers, padded with 0.

    The 12 most frequent bytes are encoded as nibbles 0 to 11, the next 48 start with 12 to 14, and
    the rest are encoded as 15 followed by their high and low nibbles.
    """
    codes = np.zeros((256, 4), np.uint16)
    for rank, byte in enumerate(np.argsort(-byte_counts, kind="stable").tolist()):
        if rank < 12:
            nibbles = [rank]
        elif rank < 60:
            nibbles = [12 + (rank - 12) // 16, (rank - 12) % 16]
        else:
            nibbles = [15, *divmod(byte, 16)]
        prefix = 1
        for position, nibble in enumerate(nibbles):
            codes[byte, position] = prefix = prefix * 16 + nibble
    return codes


def _word_shifts(histories: np.ndarray) -> np.ndarray:
    """Return the bit offset of the last separator in each column of ``_HISTORY_BYTES`` bytes."""
    shifts = np.zeros(histories.shape[1], np.uint8)
    for position in range(1, _HISTORY_BYTES):
        is_separator = (histories[position] <= SPACE) | (histories[position] == END)
        np.maximum(
            shifts, is_separator.view(np.uint8) * np.uint8(8 * position), out=shifts
        )
    return shifts


def _chunk_slices(length: int, keys_per_item: int = 1) -> list[slice]:
    size = _KEYS_AT_ONCE // keys_per_item
    return [slice(start, min(start + size, length)) for start in range(0, length, size)]


def _events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an event id per byte and end marker, and a sample history and the byte per event."""
    data, offsets = text_bytes(texts, _LOWER_CASE)
    data = np.insert(data, np.repeat(offsets, _HISTORY_BYTES), END)
    symbols = data[_HISTORY_BYTES:]
    histories = np.ndarray(len(symbols), "<u8", data, strides=(1,))
    history_bytes = np.ndarray(
        (_HISTORY_BYTES, len(symbols)), np.uint8, data, strides=(1, 1)
    )
    ends = offsets[1:] + _HISTORY_BYTES * np.arange(len(texts))
    padding = (ends[:, None] + np.arange(1, _HISTORY_BYTES)).ravel()

    def hash_events(chunk: slice) -> np.ndarray:
        shifts = np.minimum(
            _word_shifts(history_bytes[:, chunk]), 8 * (_HISTORY_BYTES - max(ORDERS))
        )
        return ((histories[chunk] >> shifts) * _HASH_MULTIPLIER ^ symbols[chunk]).view(
            np.intp
        )

    indexer = KeyIndexer(len(symbols) // 8)
    events = np.empty(len(symbols), np.int32)
    sample_positions = [np.empty(0, np.uint32)]
    for chunk in _chunk_slices(len(symbols)):
        keys, (pad_start, pad_stop) = hash_events(chunk), padding.searchsorted(
            [chunk.start, chunk.stop]
        )
        # Map the padding after each text to the first event so it creates no new events.
        keys[padding[pad_start:pad_stop] - chunk.start] = hash_events(slice(1))
        n_known = len(indexer)
        events[chunk] = indexer.numbers(keys)
        new_positions = np.flatnonzero(events[chunk] >= n_known) + chunk.start
        sample_positions.append(np.empty(len(indexer) - n_known, np.uint32))
        sample_positions[-1][events[new_positions] - n_known] = new_positions
    del indexer
    sample_positions = np.concatenate(sample_positions)
    sample_positions[events[:1]] = 0
    return events, histories[sample_positions], symbols[sample_positions]


class EncodedTexts:
    """A batch of texts encoded as events, each a byte paired with its longest context.

    The longest context determines the shorter ones and most events repeat, so ``cells`` has just
    one row per nibble of each distinct event, with one column per context.
    """

    def __init__(self, texts: pa.Array, codes: np.ndarray, slot_bits: int = SLOT_BITS):
        self.sizes = text_sizes(texts).astype(np.intp)
        self.by_size = np.argsort(self.sizes, kind="stable")
        self._starts = (
            np.cumsum(self.sizes + _HISTORY_BYTES) - self.sizes - _HISTORY_BYTES
        )
        self._events, self._histories, symbols = _events(texts)
        self._n_nibbles = np.count_nonzero(codes, axis=1).astype(np.uint8).take(symbols)
        self._row_ends = np.cumsum(self._n_nibbles, dtype=np.uint32)
        self._symbols = symbols
        self._codes = codes
        self._slot_bits = slot_bits

    def _cells_of(self, events: slice) -> np.ndarray:
        history = self._histories[events]
        n_nibbles = self._n_nibbles[events]
        code_prefixes = self._codes.take(self._symbols[events], axis=0).ravel()
        shifts = [np.uint8(8 * (_HISTORY_BYTES - order)) for order in ORDERS]
        shifts.append(
            _word_shifts(history.view(np.uint8).reshape(-1, _HISTORY_BYTES).T.copy())
        )
        slots = np.empty((len(history), N_CONTEXTS), np.intp)
        for context, shift in enumerate(shifts):
            hashed = (history >> shift ^ np.uint64(context << 60)) * _HASH_MULTIPLIER
            slots[:, context] = (hashed >> np.uint64(64 - self._slot_bits)).view(
                np.intp
            )
        cells = np.repeat(slots * SLOT_CELLS, n_nibbles, axis=0)
        cells ^= code_prefixes.compress(code_prefixes > 0)[:, None]
        return cells

    @property
    def cells(self) -> np.ndarray:
        """The full cell table, recomputed on each access.

        For large batches, ``numbered_cells`` uses far less memory.
        """
        return self._cells_of(slice(None))

    def numbered_cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct cells and the index of each ``cells`` entry among them."""
        indexer = KeyIndexer(2 * len(self._symbols))
        offset = 0
        indices = np.empty(int(self._n_nibbles.sum()) * N_CONTEXTS, np.int32)
        for chunk in _chunk_slices(len(self._symbols), N_CONTEXTS):
            cells = self._cells_of(chunk).ravel()
            indices[offset : offset + len(cells)] = indexer.numbers(cells)
            offset += len(cells)
        sorted_cells = np.sort(indexer.keys)
        ranks = np.empty(len(indexer), np.int32)
        for chunk in _chunk_slices(len(sorted_cells)):
            ranks[indexer.numbers(sorted_cells[chunk])] = np.arange(
                chunk.start, chunk.stop, dtype=np.int32
            )
        for chunk in _chunk_slices(len(indices)):
            indices[chunk] = ranks.take(indices[chunk])
        return sorted_cells, indices.reshape(-1, N_CONTEXTS)

    def occurrences(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each row of ``cells`` in the selected texts."""
        lengths = np.where(text_mask, self.sizes + 1, 0)
        run_lengths = np.column_stack(
            [lengths, self.sizes + _HISTORY_BYTES - lengths]
        ).ravel()
        event_mask = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        counts = np.zeros(len(self._n_nibbles), np.uint32)
        for chunk in _chunk_slices(len(event_mask)):
            np.add.at(counts, self._events[chunk][event_mask[chunk]], np.uint32(1))
        return np.repeat(counts, self._n_nibbles)

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, bool]]:
        """Yield ``(batch, text_indices, cell_rows, is_last)`` for each block.

        ``batch`` is a slice of ``by_size``, since texts of similar size share nearly all their
        blocks. For each nibble, ``text_indices`` gives its text within the batch and ``cell_rows``
        its row of ``cells``. ``is_last`` marks the batch's final block.
        """
        for batch in slice_by_size(
            self.sizes[self.by_size] + FIRST_BLOCK, _BYTES_PER_CHUNK
        ):
            text_ids = self.by_size[batch]
            starts = self._starts[text_ids]
            lengths = self.sizes[text_ids] + 1
            offset = 0
            while offset < lengths.max():
                block_size = min(max(offset, FIRST_BLOCK), LARGEST_BLOCK)
                n_bytes = np.clip(lengths - offset, 0, block_size)
                positions, text_ends = _ranges_ending_at(
                    starts + offset + n_bytes, n_bytes
                )
                events = self._events.take(positions, mode="wrap").astype(np.intp)
                stops = self._row_ends.take(events, mode="wrap")
                cell_rows, ends = _ranges_ending_at(
                    stops, self._n_nibbles.take(events, mode="wrap")
                )
                n_nibbles = np.diff(np.append(0, ends).take(text_ends), prepend=0)
                text_indices = np.repeat(np.arange(len(n_bytes)), n_nibbles)
                offset = offset + block_size
                yield batch, text_indices, cell_rows, offset >= lengths.max()


def _ranges_ending_at(
    stops: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges ``[stop - length, stop)`` and the end offset of each."""
    ends = np.cumsum(lengths, dtype=np.intp)
    return np.repeat(stops - ends, lengths) + np.arange(ends[-1]), ends


def cell_blocks(
    texts: pa.Array, codes: np.ndarray, slot_bits: int = SLOT_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks in order: the text ids, each nibble's index into them, and its cell per context."""
    encoded = EncodedTexts(texts, codes, slot_bits)
    cells = encoded.cells
    for batch, text_indices, cell_rows, _ in encoded.blocks():
        yield encoded.by_size[batch], text_indices, cells[cell_rows].T


def cell_counts(
    texts: pa.Array, is_training: pa.Array, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells of all texts and their counts in the training texts."""
    encoded = EncodedTexts(texts, codes)
    occurrences = encoded.occurrences(is_training.to_numpy(zero_copy_only=False))
    cells, indices = encoded.numbered_cells()
    counts = np.zeros(len(cells), np.uint32)
    for context_indices in indices.T:
        np.add.at(counts, context_indices, occurrences)
    return cells, counts


def compute_predictors(counts: np.ndarray) -> np.ndarray:
    """Compute the scaled logits of each cell's four bits, packed as the bytes of one integer.

    Logits are rounded to even values, which frees the lowest bit to flag a trusted slot.
    """
    counts = counts.reshape(-1, SLOT_CELLS)
    logits = np.zeros((*counts.shape, len(_BITS)), np.int8)
    for slots in np.array_split(np.flatnonzero(counts.any(axis=1)), 64):
        branch_counts = counts[slots]
        for bit in _BITS[::-1]:
            zeros = branch_counts[:, 0::2]
            ones = branch_counts[:, 1::2]
            one_logits = 2 * np.rint(
                LOGIT_SCALE / 2 * np.log((ones + _PRIOR) / (zeros + _PRIOR))
            )
            branch_logits = (
                np.stack([-one_logits, one_logits], axis=2)
                .clip(-126, 126)
                .reshape(branch_counts.shape)
            )
            logits[slots, :, bit] = np.repeat(
                branch_logits.astype(np.int8), 8 >> bit, axis=1
            )
            branch_counts = zeros + ones
        logits[slots, :, 0] |= branch_counts >= _TRUSTED_COUNT
    return logits.view("<i4").ravel()


def cell_predictors(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Apply ``compute_predictors`` to the given cells, summing the counts of duplicate cells."""
    slot_indices, slots = pd.factorize(cells // SLOT_CELLS)
    cell_indices = slot_indices * SLOT_CELLS + (cells & SLOT_CELLS - 1)
    totals = np.bincount(cell_indices, counts, len(slots) * SLOT_CELLS).astype(
        np.float32
    )
    return compute_predictors(totals).take(cell_indices)


def initial_weights() -> np.ndarray:
    """Return the initial mixer weights for each gate.

    From the longest context down, each takes most of the remaining weight if it is trusted.
    """
    weights = np.empty((N_CONTEXTS, N_GATES), np.float32)
    remaining = np.ones(N_GATES)
    for context in reversed(range(N_CONTEXTS)):
        share = np.where(np.arange(N_GATES) >> context & 1, 0.7, 0.3) if context else 1
        weights[context], remaining = remaining * share, remaining * (1 - share)
    return weights


def _apply_gradients(
    params: np.ndarray,
    indices: np.ndarray,
    gradients: np.ndarray,
    learning_rates: np.ndarray,
) -> None:
    """Update the parameters in place with a clipped step along their summed gradients."""
    gradient_sums = np.zeros_like(params)
    np.add.at(gradient_sums, indices.ravel(), gradients.ravel())
    params += (learning_rates * gradient_sums).clip(-MAX_STEP, MAX_STEP)


def _block_code_lengths(
    scaled_logits: np.ndarray,
    trust_masks: np.ndarray,
    text_indices: np.ndarray,
    mixer: np.ndarray,
    refiner: np.ndarray,
    is_last: bool,
) -> np.ndarray:
    """Return each nibble's code length in nats, updating the mixer and refiner unless ``is_last``."""
    gates = text_indices * N_GATES + trust_masks
    inputs = scaled_logits.T.astype(np.float32, order="C").reshape(
        N_CONTEXTS, len(_BITS), -1
    )
    mixed = np.einsum(
        "cbn,cn->bn", inputs, (mixer / LOGIT_SCALE).take(gates, axis=1, mode="wrap")
    )

    signs = ((mixed > 0).view(np.int8) - (mixed < 0).view(np.int8)).astype(np.float32)
    logits = np.abs(mixed, out=mixed)
    levels = logits.clip(0, N_LEVELS - 1).astype(np.int32)
    levels += (text_indices * N_LEVELS).astype(np.int32)
    levels = levels.astype(np.intp)
    logits += refiner.take(levels, mode="wrap")
    logits *= signs
    odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
    errors = np.reciprocal(odds + 1)
    odds *= errors
    nats = -np.log(odds.prod(axis=0))
    if is_last:
        return nats

    gate_counts = np.bincount(gates, minlength=mixer.shape[1])
    for weights, gradients in zip(mixer, np.einsum("cbn,bn->cn", inputs, errors)):
        _apply_gradients(
            weights,
            gates,
            gradients,
            MIXER_RATE / LOGIT_SCALE / (gate_counts + DAMPING),
        )
    n_nibbles = np.repeat(gate_counts.reshape(-1, N_GATES).sum(axis=1), N_LEVELS)
    _apply_gradients(
        refiner, levels, errors * signs, REFINER_RATE / (n_nibbles + DAMPING)
    )
    return nats


def _compute_code_lengths(encoded: EncodedTexts, logits: np.ndarray) -> np.ndarray:
    """Return each text's code length in nats, given a predictor per entry of ``encoded.cells``.

    The set of trusted contexts selects the mixer weights, and the refiner adds a correction looked
    up by the quantised mixed logit. Both are reset for each text and take a gradient step after
    each block, so a bit's probability depends only on what precedes it in its own text.

    ``logits`` is modified in place to avoid a copy.
    """
    packed = logits.reshape(-1, N_CONTEXTS)
    n_texts = len(encoded.sizes)
    trust_masks = sum(
        (packed[:, i] & 1).astype(np.uint8) << i for i in range(N_CONTEXTS)
    )
    inputs = np.bitwise_and(packed, ~1, out=packed).view(np.int8)
    weights = np.tile(initial_weights(), n_texts)
    corrections = np.zeros(n_texts * N_LEVELS, np.float32)
    nats = np.zeros(n_texts)
    for batch, text_indices, cell_rows, is_last in encoded.blocks():
        mixer = weights[:, batch.start * N_GATES : batch.stop * N_GATES]
        refiner = corrections[batch.start * N_LEVELS : batch.stop * N_LEVELS]
        block_logits, block_masks = (
            array.take(cell_rows, axis=0, mode="wrap")
            for array in (inputs, trust_masks)
        )
        nibble_nats = _block_code_lengths(
            block_logits, block_masks, text_indices, mixer, refiner, is_last
        )
        nats[encoded.by_size[batch]] += np.bincount(
            text_indices, nibble_nats, batch.stop - batch.start
        )
    return nats


def code_lengths(
    texts: pa.Array,
    codes: np.ndarray,
    logits: np.ndarray,
    cell_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return each text's code length in nats, including its end marker.

    ``logits`` holds the output of ``compute_predictors``, either as a dense table or aligned with
    ``cell_ids``, which must include every cell in the texts.
    """
    if cell_ids is None:
        encoded = EncodedTexts(
            texts, codes, (len(logits) // SLOT_CELLS).bit_length() - 1
        )
        return _compute_code_lengths(encoded, logits.take(encoded.cells))
    encoded = EncodedTexts(texts, codes)
    return _compute_code_lengths(
        encoded, logits.take(pd.Index(cell_ids).get_indexer(encoded.cells.ravel()))
    )


def local_code_lengths(
    texts: pa.Array, codes: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Compute ``code_lengths`` from predictors aligned with the cells from ``cell_counts``."""
    encoded = EncodedTexts(texts, codes)
    return _compute_code_lengths(encoded, logits[encoded.numbered_cells()[1]])
