import math
import random

import pytest

from playtide.llm.decontamination import find_contamination
from playtide.llm.plans import benchmark_contamination, read_reference_sql
from tests.llm.corpora import documents, run_sql
from tests.support import assert_same_rows, make_df, collect_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def test_plan_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, read_reference_sql("benchmark_contamination"))
    assert 0 < sum(expected["contaminated"].to_pylist()) < len(expected)
    assert_same_rows(benchmark_contamination(spark, corpus_dir), expected)


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_prefix_filter_matches_brute_force(without_broadcasts, containment):
    rng = random.Random(1)
    items = [
        rng.choices("abcd", k=length)
        for length in (1, 2, 5, 6, 6, 9, 14, 14, 20, 30, 30)
    ]
    items[0] = ["e"]
    texts = [
        rng.choices("abcde", [9, 9, 9, 9, 0.2], k=rng.randrange(40)) for _ in range(150)
    ]
    texts += [
        items[-1][:6],
        items[-1][-6:],
        items[-1][:5],
        items[-1][5:],
        *[items[-2]] * 75,
    ]

    expected = []
    for doc_id, words in enumerate(texts):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(items):
            window_size, width = min(len(item), 6), min(len(item), 2)
            offsets = range(window_size - width + 1)
            for item_start in range(len(item) - window_size + 1):
                for doc_start in range(len(words) - window_size + 1):
                    match_count = sum(
                        words[doc_start + n :][:width] == item[item_start + n :][:width]
                        for n in offsets
                    )
                    if match_count >= math.ceil(round(containment * len(offsets), 6)):
                        matched_positions.update(
                            range(doc_start, doc_start + window_size)
                        )
                        matched_item_ids.add(str(item_id))
        expected.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )

    docs = documents(without_broadcasts, [", ".join(words).upper() for words in texts])
    benchmark = make_df(
        without_broadcasts, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    result = find_contamination(
        docs, benchmark, window_words=6, shingle_words=2, min_containment=containment
    )
    assert (
        sorted(collect_tuples(result, "doc_id", "n_words", "n_hit", "item_ids"))
        == expected
    )


def test_empty_benchmark_reports_no_contamination(spark):
    result = find_contamination(
        documents(spark, ["a b c"]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_tuples(result) == [(0, 3, [], [], 0)]
