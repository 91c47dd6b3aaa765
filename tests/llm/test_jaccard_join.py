import random
from itertools import combinations

import numpy as np
import pytest
from tallyworks.llm.kernels import signatures
from tests.llm.corpora import (
    apply_random_edits,
    lowercase_ascii,
    generate_edge_case_rows,
    generate_text,
    tokenize,
)


def extract_shingles(text: str | None, size: int) -> frozenset:
    words = tokenize(lowercase_ascii(text))
    return frozenset(zip(*(words[i:] for i in range(min(size, len(words))))))


def cluster_brute_force(
    rows: list[tuple], size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [extract_shingles(text, size) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and 100 * len(a & b) >= threshold_percent * (len(a) + len(b - a))
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    clusters = {label: [] for label in labels}
    for (doc_id, _), label in zip(rows, labels):
        clusters[label].append(doc_id)
    return [
        (
            doc_id,
            len(shingles),
            min(set(clusters[label]) - {None}, default=None),
            len(clusters[label]),
        )
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def generate_near_duplicate_rows() -> list[tuple]:
    """Generate clusters with and without their original, an edit chain, and texts sharing a prefix."""
    rng = random.Random(11)
    original, omitted_original, shared_prefix, chain_text = (
        generate_text(rng, 110) for _ in range(4)
    )
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(110)),
    ]
    texts += [
        apply_random_edits(rng, omitted_original, rng.randint(1, 2)) for _ in range(90)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 30))}" for _ in range(80)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (9, 11, 12, 14)]
    rng.shuffle(texts)
    edge_cases = generate_edge_case_rows(5000)
    return [
        *enumerate(texts),
        *edge_cases,
        (
            -5,
            apply_random_edits(rng, dict(edge_cases)[9100], 20)
            .upper()
            .replace("É", "é"),
        ),
    ]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_threshold_share_signature_after_position_filter(percent):
    rng = np.random.default_rng(percent)
    for _ in range(400):
        n_union = int(rng.choice([rng.integers(1, 20), rng.integers(20, 600)]))
        shingles = np.sort(rng.integers(0, 2**64, n_union, np.uint64))
        levels = rng.choice([-9, 3, 30, 50], n_union, p=rng.dirichlet([0.3] * 4))
        n_common = -(-n_union * percent // 100)
        # Worst case: the sets differ in the shingles that sort first.
        order = (
            np.argsort(levels, kind="stable")
            if rng.random() < 0.5
            else rng.permutation(n_union)
        )
        diff_indices = order[: n_union - n_common]
        split_mask = rng.random(len(diff_indices)) < rng.choice([0, 0.5])
        filtered_signatures, bitmaps = [], []
        for excluded_indices in (diff_indices[split_mask], diff_indices[~split_mask]):
            indices = np.delete(np.arange(n_union), excluded_indices)
            prefix_sigs, n_missing = signatures.prefix_signatures(
                shingles[indices], levels[indices], percent
            )
            filtered_signatures.append(
                set(prefix_sigs[len(indices) - n_missing >= n_common].tolist())
            )
            bitmaps.append(signatures.parity_bitmap(shingles[indices]))
        assert filtered_signatures[0] & filtered_signatures[1]
        assert np.unpackbits((bitmaps[0] ^ bitmaps[1]).view(np.uint8)).sum() <= len(
            diff_indices
        )


def test_frequent_shingles_produce_bounded_combinations_and_no_singletons():
    shingles = np.sort(np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64))
    for level in (signatures.PAIR_LEVEL, signatures.TRIPLE_LEVEL):
        prefix_sigs, _ = signatures.prefix_signatures(
            shingles, np.full(len(shingles), level), 90
        )
        assert (
            2000 < len(prefix_sigs) < len(shingles)
            and not np.isin(prefix_sigs, shingles).any()
        )
