import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import context_counts
from tallyworks.llm.kernels import context_mixing as mixing
from tallyworks.llm.kernels.numbering import KeyIndexer
from tallyworks.llm.language_model import score_texts
from tests.llm.corpora import generate_text

CODES = mixing.nibble_codes(np.bincount(list(b"  aaeeionrstlkm"), minlength=256))


def compute_cell_blocks(text: str) -> list[np.ndarray]:
    return [cells for _, _, cells in mixing.cell_blocks(pa.array([text]), CODES, 14)]


def compute_bitwise_log_loss(text: str, counts: np.ndarray) -> float:
    """Compute a text's reference log loss in nats, predicting one bit at a time from the counts."""
    weights = mixing.initial_weights().T.astype(float)
    corrections = defaultdict(float)
    nats = 0.0
    for block in compute_cell_blocks(text):
        mixer_gradients = defaultdict(list)
        refiner_gradients = defaultdict(list)
        for cells in block.T.tolist():
            slots = [counts[cell - cell % 16 :][:16] for cell in cells]
            gate = sum(int(slot.sum() >= 8) << i for i, slot in enumerate(slots))
            mixer_gradients[gate].append(0)
            for bit in map(int, f"{cells[0] % 16:04b}"):
                halves = [np.split(slot, 2) for slot in slots]
                odds = [
                    (ones.sum() + 0.4) / (zeros.sum() + 0.4) for zeros, ones in halves
                ]
                logits = (
                    np.rint(np.log(odds) * mixing.LOGIT_SCALE / 2)
                    * 2
                    / mixing.LOGIT_SCALE
                )
                mixed_logit = weights[gate] @ logits
                level = min(int(abs(mixed_logit)), mixing.N_LEVELS - 1)
                prob_one = 1 / (
                    1
                    + math.exp(-mixed_logit - np.sign(mixed_logit) * corrections[level])
                )
                nats -= math.log(prob_one if bit else 1 - prob_one)
                mixer_gradients[gate][-1] += (bit - prob_one) * logits
                refiner_gradients[level].append((bit - prob_one) * np.sign(mixed_logit))
                slots = [pair[bit] for pair in halves]
        limits = -mixing.MAX_STEP, mixing.MAX_STEP
        for gate, gradients in mixer_gradients.items():
            step = (
                mixing.MIXER_RATE * sum(gradients) / (len(gradients) + mixing.DAMPING)
            )
            weights[gate] += np.clip(step, *limits)
        for level, gradients in refiner_gradients.items():
            step = (
                mixing.REFINER_RATE * sum(gradients) / (block.shape[1] + mixing.DAMPING)
            )
            corrections[level] += np.clip(step, *limits)
    return nats


def test_kernel_matches_bitwise_reference():
    rng = random.Random(5)
    counts = np.bincount(
        np.hstack(compute_cell_blocks(generate_text(rng, 3000))).ravel(),
        minlength=16 << 14,
    )
    texts = [generate_text(rng, 150), "", "Z🌊\x00", "ab " * 200, generate_text(rng, 9)]
    actual = mixing.code_lengths(
        pa.array(texts), CODES, mixing.compute_predictors(counts)
    )
    assert actual == pytest.approx(
        [compute_bitwise_log_loss(text, counts) for text in texts], rel=1e-3
    )


def test_nibble_codes_are_unique_and_prefix_free():
    codewords = [tuple(code[code > 0]) for code in CODES]
    assert len(set(codewords)) == 256
    assert not {
        codeword[:n] for codeword in codewords for n in range(len(codeword))
    } & {*codewords}


def test_contexts_never_look_ahead():
    cells_a, cells_b = (
        np.hstack(compute_cell_blocks(f"a tale {last_char}")) for last_char in "no"
    )
    assert (cells_a[:, :7] == cells_b[:, :7]).all() and (
        cells_a[:, 7] // 16 == cells_b[:, 7] // 16
    ).all()


def test_repeated_context_is_encoded_once_and_counted_per_occurrence():
    texts = [generate_text(random.Random(3), 300), "", "\x00\x00 a\x00bcdefghijk 🌊"]
    single, repeated = (
        mixing.EncodedTexts(pa.array(texts * n), CODES) for n in (1, 50)
    )
    assert len(repeated.cells) == len(single.cells)
    cell_blocks = [block[-1] for block in mixing.cell_blocks(pa.array(texts), CODES)]
    expected_cells, base_counts = np.unique(np.hstack(cell_blocks), return_counts=True)
    cells, counts = mixing.cell_counts(
        pa.array(texts * 50), pa.array(np.arange(150) < 120), CODES
    )
    assert np.array_equal(cells, expected_cells) and np.array_equal(
        counts, 40 * base_counts
    )


def test_shard_requests_are_lossless_and_under_ten_bytes_per_cell():
    texts = pa.array([generate_text(random.Random(n), 300) for n in range(20)])
    batch = pa.record_batch({"text": texts, "held_out": np.arange(20) < 5})
    cells, counts = mixing.cell_counts(texts, pa.array(np.arange(20) >= 5), CODES)
    requests = context_counts._build_shard_requests(batch, CODES, 7)
    assert requests.nbytes < 10 * len(cells)
    request_batches = [
        requests.append_column("bundle", pa.repeat(n, len(requests))) for n in range(3)
    ]
    logits = context_counts._build_shard_response(
        pa.Table.from_batches(request_batches)
    )["logits"]
    assert (
        b"".join(logits.to_pylist())
        == mixing.cell_predictors(cells, 3 * counts).tobytes() * 3
    )


@pytest.mark.parametrize("expected", [0, 100_000])
def test_distinct_keys_get_stable_unique_indices(expected):
    rng = np.random.default_rng(1)
    key_pool = np.hstack(
        [np.arange(-50, 50), np.arange(-8, 8) << 60, rng.integers(0, 2**63, 9000)]
    )
    batches = [
        np.zeros(3, np.int64),
        *(rng.choice(key_pool, n) for n in (0, 1, 70, 900, 4000, 30_000)),
    ]
    indexer = KeyIndexer(expected)
    keys = np.concatenate(batches)
    indices = np.concatenate([indexer.numbers(batch) for batch in batches])
    assert np.array_equal(indexer.keys[indices], keys)
    assert np.array_equal(np.sort(indexer.keys), np.unique(keys))


def test_counting_and_scoring_peak_memory_is_under_eight_times_input_size():
    text = generate_text(random.Random(4), 300)
    texts = pa.array([text] * ((12 << 20) // len(text)))
    tracemalloc.start()
    try:
        cells, counts = mixing.cell_counts(texts, pa.repeat(True, len(texts)), CODES)
        mixing.local_code_lengths(texts, CODES, mixing.cell_predictors(cells, counts))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8 * texts.nbytes


@pytest.mark.parametrize("keys_at_once", [4, 13, 200])
def test_counts_and_code_lengths_are_independent_of_key_batch_size(
    monkeypatch, keys_at_once
):
    texts = pa.array(
        ["", generate_text(random.Random(2), 100), "", "", "Z🌊\x00", "ab " * 50, "a"]
    )

    def compute_results() -> list[list]:
        cells, counts = mixing.cell_counts(texts, pa.array(np.arange(7) != 4), CODES)
        nats = mixing.local_code_lengths(
            texts, CODES, mixing.cell_predictors(cells, counts)
        )
        return [cells.tolist(), counts.tolist(), nats.tolist()]

    expected = compute_results()
    monkeypatch.setattr(mixing, "_KEYS_AT_ONCE", keys_at_once)
    assert compute_results() == expected
