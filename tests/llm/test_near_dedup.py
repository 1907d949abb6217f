import itertools
import random
from collections import Counter

import numpy as np
import pytest

from playtide.llm.arrays import lengths_to_bounds, mix64
from playtide.llm.darts import dart_minhash
from playtide.llm.near_dedup import TaskLimits, find_near_duplicates
from tests.brute_force import reference_connected_components
from tests.llm.corpora import documents, spaced_words, words
from tests.support import assert_same_rows


def weighted_jaccard(first: Counter, second: Counter) -> float:
    return sum((first & second).values()) / sum((first | second).values())


def signatures(weighted_sets, size):
    elements = mix64(
        np.array(
            [element for weights in weighted_sets for element in weights], np.uint64
        )
    )
    weights = np.array(
        [weight for weights in weighted_sets for weight in weights.values()], float
    )
    return dart_minhash(
        elements, weights, lengths_to_bounds(list(map(len, weighted_sets))), size
    )


@pytest.mark.parametrize(
    ("length", "heaviest"), [(1, 3), (8, 1000), (300, 2.5), (20_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(length, heaviest):
    rng = random.Random(length)
    first, second = (
        Counter({element: rng.uniform(0, heaviest) for element in range(length)})
        for _ in range(2)
    )
    first_signature, second_signature, empty_signature = signatures(
        [first, second, {}], 4000
    )
    assert (first_signature == second_signature).mean() == pytest.approx(
        weighted_jaccard(first, second), abs=0.03
    )
    assert np.isinf(empty_signature).all()


def test_union_signature_is_elementwise_minimum_of_subset_signatures():
    subsets = [{element: 1 + element % 5} for element in range(200)]
    [union_signature] = signatures(
        [{element: weight for subset in subsets for element, weight in subset.items()}],
        50,
    )
    assert union_signature.tolist() == signatures(subsets, 50).min(axis=0).tolist()


def make_overlapping_texts():
    """Generate exact duplicates, an edit chain, variants near the threshold, and texts that only share a passage."""
    rng = random.Random(1)

    def replace_words(original, num_edits):
        changed = list(original)
        for index in rng.sample(range(len(changed)), num_edits):
            changed[index] = f"new{rng.randrange(3)}"
        return changed

    base_words = words(rng, 120)
    passage = words(rng, 70)
    chain = [words(rng, 120)]
    for _ in range(15):
        chain.append(replace_words(chain[-1], 2))
    texts = (
        chain
        + [replace_words(base_words, rng.choice([1, 2, 3])) for _ in range(60)]
        + [words(rng, 50)] * 60
    )
    texts += [passage + words(rng, rng.randint(5, 25)) for _ in range(50)] + [
        words(rng, 40) for _ in range(20)
    ]
    texts = [" ".join(text) for text in texts] + [
        "a b",
        "A\nb",
        "b a",
        "",
        None,
        "la " * 50,
        "la " * 55,
        "la " * 200,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "limits", [TaskLimits(), TaskLimits(documents=8)], ids=["whole", "split"]
)
def test_clusters_match_all_pairs_comparison(without_broadcasts, limits):
    texts = make_overlapping_texts()
    shingle_counts = [
        Counter(tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1)))
        for w in map(spaced_words, texts)
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if weighted_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    expected = [
        (*row, row[0] == row[1])
        for row in reference_connected_components(range(len(texts)), similar_pairs)
    ]
    assert_same_rows(
        find_near_duplicates(documents(without_broadcasts, texts), limits=limits),
        expected,
    )
