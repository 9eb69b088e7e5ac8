import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from threadmill.llm.order_minhash import (
    SketchConfig,
    fingerprint,
    estimate_similarity,
    with_fingerprints,
)

TEXT = generate_prose(0, 150)


def fingerprint_similarity(text_a, text_b, config=SketchConfig()):
    a = fingerprint(text_a, config)
    b = fingerprint(text_b, config)
    return (
        sum(a[n : n + 2] == b[n : n + 2] for n in range(0, len(a), 2)) / config.n_slots
    )


def ordered_pair_similarity(text_a, text_b, k=8):
    """Return the fraction of occurrence-numbered k-mer pairs in both texts in the same order."""

    def get_kmer_positions(text):
        padded = "\0" * (k - 1) + text + "\0" * (k - 1)
        counts = Counter()
        positions = {}
        for pos in range(len(padded) - k + 1):
            counts[kmer := padded[pos : pos + k]] += 1
            positions[kmer, counts[kmer]] = pos
        return positions

    a = get_kmer_positions(text_a)
    b = get_kmer_positions(text_b)
    n_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    union_size = len(a.keys() | b.keys())
    return n_concordant / (union_size * (union_size - 1) / 2)


@pytest.mark.parametrize(
    "edit",
    [
        lambda text: text[:200] + generate_prose(99, 15),
        lambda text: text[150:] + text[:150],
        lambda text: text + text,
        lambda text: generate_prose(99, 50),
    ],
    ids=["new end", "halves swapped", "doubled", "unrelated"],
)
@pytest.mark.parametrize("n_slots", [32, 512])
def test_fingerprints_approximate_ordered_pair_similarity(edit, n_slots):
    texts = [generate_prose(seed, 45) for seed in range(30)]
    config = SketchConfig(n_slots=n_slots)
    errors = [
        fingerprint_similarity(t, edit(t), config) - ordered_pair_similarity(t, edit(t))
        for t in texts
    ]
    assert abs(sum(errors) / len(errors)) < 0.04


def test_order_sensitivity_requires_tuple_size_above_one():
    swapped = TEXT[500:] + TEXT[:500]
    assert (
        fingerprint_similarity(TEXT, swapped, SketchConfig(tuple_size=1))
        > 0.9
        > 0.65
        > fingerprint_similarity(TEXT, swapped)
    )


def test_similarity_decreases_with_edit_distance():
    positions = random.Random(0).sample(range(len(TEXT)), 120)
    edited_texts = [
        "".join(
            "#" if pos in positions[:n_edits] else char for pos, char in enumerate(TEXT)
        )
        for n_edits in (0, 5, 30, 120)
    ]
    sim_0, sim_5, sim_30, sim_120 = (
        fingerprint_similarity(TEXT, text) for text in edited_texts
    )
    assert 1 == sim_0 > sim_5 > sim_30 > sim_120


def test_handles_edge_cases_and_long_texts_with_different_suffixes(spark):
    prefix = generate_prose(1, 100_000)
    pairs = [(text, text) for text in EDGE_CASE_TEXTS * 2] + [(None, ""), ("x", "y")]
    pairs.append(
        (prefix + generate_prose(2, 30_000), prefix + generate_prose(3, 30_000))
    )
    pairs_df = with_conflicting_columns(
        table(spark, "documents", [(None, *pair) for pair in pairs])
    )
    fingerprints_df = with_fingerprints(
        pairs_df, {"text": "fingerprint", "lang": "other"}
    )
    scores = fingerprints_df.select(
        estimate_similarity("fingerprint", "other")
    ).collect()
    *equal_scores, different_score, long_text_score = (score for (score,) in scores)
    assert (
        equal_scores == [1.0] * 15
        and different_score == 0
        and 0.2 < long_text_score < 0.8
    )
