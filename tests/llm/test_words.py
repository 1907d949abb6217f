import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtide.llm.arrays import concat_ranges
from playtide.llm.documents import deduplicate_by_doc_id
from playtide.llm.groups import filter_duplicate_groups
from playtide.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    WordBatch,
    shingles,
)
from tests.llm.corpora import lower_ascii, spaced_words
from tests.support import assert_same_rows, make_df, collect_tuples

TEXTS = st.lists(st.none() | st.text("aAb1é漢 \n\t.-\x00", max_size=60), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_and_hashes_uniquely_identify_words(texts):
    batch = WordBatch(pa.array(texts, pa.string()), ALPHANUMERIC_TRANSLATION)
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        for text in texts
    ]
    words = [
        word.decode()
        for word in batch.spelled(
            concat_ranges(batch.bounds[:-1], batch.counts)
        ).to_pylist()
    ]
    assert batch.counts.tolist() == list(map(len, expected)) and words == sum(
        expected, []
    )
    hashes = batch.hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@given(TEXTS)
@settings(deadline=None)
def test_shingle_hashes_match_iff_ngrams_match(texts):
    hashes = shingles(
        WordBatch(pa.array(texts, pa.string()), WHITESPACE_TRANSLATION), 3
    )[0].tolist()
    ngrams = [
        tuple(words[n : n + 3])
        for words in map(spaced_words, texts)
        for n in range(max(len(words) - 2, 1))
    ]
    assert len(hashes) == len(ngrams) and len(set(hashes)) == len(set(ngrams)) == len(
        set(zip(hashes, ngrams))
    )


def test_deduplicate_by_doc_id_keeps_row_with_max_text(spark):
    rows = [
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 1, None),
        ("x", None, "c"),
        ("x", 3, ""),
    ] + [("x", 2, None)] * 2
    deduplicated_df = deduplicate_by_doc_id(
        make_df(spark, rows, "row string, doc_id bigint, text string")
    )
    assert_same_rows(deduplicated_df, [("y", 1, "b"), ("x", 2, None), ("x", 3, "")])


def test_skewed_group_is_spread_across_partitions(without_broadcasts):
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = (
        "CASE WHEN id < 6000 THEN 0 WHEN id < 8000 THEN id DIV 2 ELSE id END AS key"
    )
    df = without_broadcasts.range(9_000).selectExpr("id", key_expr)
    rows = collect_tuples(
        filter_duplicate_groups(df, "key", first=F.min("id")).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(size for *_, size, _, _ in rows) == {6000: 6000, 2: 2000}
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 8_000 / 3
