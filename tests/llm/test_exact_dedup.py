import random
from collections import defaultdict

import pytest

from playtide.llm.exact_dedup import (
    POLYNOMIALS,
    find_exact_duplicates,
    compute_fingerprints,
)
from playtide.llm.plans import exact_duplicates, read_reference_sql
from tests.llm.corpora import documents, lower_ascii, random_prose, run_sql
from tests.support import assert_same_rows, collect_tuples


def test_plan_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        exact_duplicates(spark, corpus_dir),
        run_sql(corpus_dir, read_reference_sql("exact_duplicates")),
    )


@pytest.mark.parametrize("chunk_bytes", [3, 1 << 16])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "abc", "añ🙂" * 5, random_prose(random.Random(1))]
    expected = [
        (
            len(data),
            *(
                sum(byte * pow(x, n, prime) for n, byte in enumerate(data)) % prime
                for x, prime in POLYNOMIALS
            ),
        )
        for data in map(str.encode, texts)
    ]
    actual = sorted(
        collect_tuples(
            compute_fingerprints(documents(spark, texts), False, chunk_bytes)
        )
    )
    assert [tuple(fingerprint.values()) for _, fingerprint in actual] == expected


def test_resolves_fingerprint_collisions_by_comparing_chunks(without_broadcasts):
    rng = random.Random(2)
    # With x = 1 a fingerprint is the sum of the bytes, so anagrams collide.
    texts = rng.choices(
        [
            "same start ab",
            "SAME start AB",
            "same start ba",
            "same strat ab",
            "É",
            "é",
            "",
            None,
        ],
        k=300,
    )
    texts += ["start same ab", "alone"]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[lower_ascii(text)].append(doc_id)
    actual = find_exact_duplicates(
        documents(without_broadcasts, texts), chunk_bytes=4, polynomials=[(1, 251)]
    )
    assert_same_rows(
        actual,
        [(n, ids[-1], len(ids), n == ids[-1]) for ids in groups.values() for n in ids],
    )
