import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtide.llm.plans import multilingual_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary():
    return multilingual_vocabulary()


@pytest.fixture(scope="session")
def corpus_dir(sample_data, tmp_path_factory):
    """Write a copy of the smallest sample corpus with edge-case texts added to the documents and benchmark."""
    folder = tmp_path_factory.mktemp("corpus")
    edge_cases = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100_000] * 2
    extra_rows = {
        "documents": [
            {"doc_id": 10_000 - index, "text": text}
            for index, text in enumerate(edge_cases)
        ],
        "benchmark": [
            {"item_id": index % 3 or None, "text": text}
            for index, text in enumerate(edge_cases)
        ],
        "labels": [{"doc_id": 10_000, "quality": 1}, {"doc_id": 9_999, "toxic": 0}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(sample_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the texts in `corpus_dir` keyed and sorted by `doc_id`, with nulls replaced by empty strings."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }
