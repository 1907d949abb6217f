"""Test every operator and stage on nulls, empty and long texts, duplicate rows, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from playtide.llm.byte_bpe import encode_texts
from playtide.llm.decontamination import find_contamination
from playtide.llm.exact_dedup import find_exact_duplicates
from playtide.llm.language_model import score_with_language_model
from playtide.llm.line_dedup import remove_repeated_chunks
from playtide.llm.near_dedup import find_near_duplicates
from playtide.llm.plans import multilingual_vocabulary, read_table
from playtide.llm.pseudonyms import pseudonymize
from playtide.llm.quality import score_quality, train_quality_model
from playtide.llm.token_shards import TokenShards
from playtide.llm.toxicity import score_toxicity, train_toxicity_model
from playtide.runtime import create_work_folder
from tests.llm.corpora import CLASHING_COLUMNS, DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_df

ROWS = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "no id")]
IDS = list(range(len(EDGE_CASE_TEXTS)))
ALL_ROW_IDS = [doc_id for doc_id, _ in ROWS]


def labels(docs):
    return docs.select(
        "doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id") % 2).alias("label")
    )


def shards(spark, docs, _):
    return (
        TokenShards(create_work_folder(spark, "tokens"))
        .write(docs, multilingual_vocabulary(), 0)
        .documents()
    )


# Each case is (operator, expected doc IDs, expected column values for the null text at doc_id 0).
CASES = {
    "quality": (
        lambda _, docs, __: score_quality(
            docs, train_quality_model(docs, labels(docs))
        ),
        ALL_ROW_IDS,
        {},
    ),
    "toxicity": (
        lambda _, docs, __: score_toxicity(
            docs, train_toxicity_model(docs, labels(docs))
        ),
        ALL_ROW_IDS,
        {},
    ),
    "pseudonyms": (
        lambda _, docs, __: pseudonymize(docs, "key"),
        ALL_ROW_IDS,
        {"text": None, "spans": []},
    ),
    "lines": (
        lambda _, docs, __: remove_repeated_chunks(docs),
        IDS,
        {"text": None, "n_removed_lines": 0},
    ),
    "contamination": (
        lambda spark, docs, folder: find_contamination(
            docs, read_table(spark, folder, "benchmark")
        ),
        IDS,
        {"n_words": 0, "n_hit": 0, "item_ids": []},
    ),
    "shards": (shards, IDS, {"start": 0, "tokens": bytes(4)}),
    "exact": (
        lambda _, docs, __: find_exact_duplicates(docs),
        IDS,
        {"keep_id": 1, "group_size": 2},
    ),
    "language": (
        lambda _, docs, __: score_with_language_model(docs, F.lit(True)),
        IDS,
        {"n_tokens": 1, "n_known": 1},
    ),
    "bpe": (
        lambda _, docs, __: encode_texts(docs, multilingual_vocabulary(), True, True),
        ALL_ROW_IDS,
        {"ids": []},
    ),
    "near": (
        lambda _, docs, __: find_near_duplicates(docs),
        IDS,
        {"class_id": 0, "class_size": 4},
    ),
    "toxicity stage": (STAGES[0][1], ALL_ROW_IDS, {"text": None, "score": "extra"}),
    "exact stage": (STAGES[1][1], [1, 2, 3, 4, 5, 6, 7, 8, 10], {}),
    "near stage": (
        STAGES[2][1],
        [0, 4, 5, 6, 7, 8, 9],
        {"text": None, "kept": "extra"},
    ),
    "contamination stage": (
        STAGES[3][1],
        [0, 1, 2, 3, 9, 10],
        {"text": None, "spans": "extra"},
    ),
    "bpe stage": (STAGES[4][1], ALL_ROW_IDS, {"ids": [], "n_tokens": 0}),
}


@pytest.fixture(scope="module")
def odd_results(spark, corpus_dir, run_ahead):
    def run_case(name):
        session = spark.newSession()
        extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")) | {
            "lang": F.lit(None).cast("string")
        }
        inputs = (
            make_df(session, rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
            for rows in (ROWS, [])
        )
        return [CASES[name][0](session, docs, corpus_dir).toArrow() for docs in inputs]

    return run_ahead("odd_results", run_case)


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_and_empty_input(odd_results, name):
    (result, empty_result), (_, expected_ids, expected_for_null_text) = (
        odd_results[name].result(),
        CASES[name],
    )
    assert_same_rows(result.select(["doc_id"]), list(zip(expected_ids)))
    for row in result.to_pylist():
        assert row["doc_id"] != 0 or expected_for_null_text.items() <= row.items()
        assert name not in ("quality", "toxicity") or 0 <= row["score"] <= 1
    assert (
        empty_result.num_rows == 0 and empty_result.column_names == result.column_names
    )
    if name.endswith("stage") and name != "bpe stage":
        assert result.column_names == ["doc_id", "text", *CLASHING_COLUMNS, "lang"]
