import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import DOCUMENT_SCHEMA, random_prose, random_sentence
from tests.support import arrow_table, collect_tuples


def test_pipeline_applies_each_filter_and_encodes_clean_documents(
    spark, tmp_path, vocabulary
):
    rng = random.Random(1)
    benchmark_text = random_sentence(rng, 30)
    texts = [random_prose(rng, 8) for _ in range(300)]
    # Append synthetic insults to create toxic documents.
    toxic_ids = range(0, 300, 6)
    for doc_id in toxic_ids:
        texts[doc_id] += " nitwit dolt"
    injected_texts = [
        f"{random_prose(rng)} n1tw1t d o l t",
        texts[1].upper(),
        f"{texts[2]} Extra.",
        f"{random_prose(rng)} {benchmark_text[20:120]}",
    ]
    tables = {
        "documents": arrow_table(enumerate(texts + injected_texts), DOCUMENT_SCHEMA),
        "labels": arrow_table(
            [(n, 1, int(n in toxic_ids)) for n in range(300)],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": arrow_table([(1, benchmark_text)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    clean_docs = [
        (n, text)
        for n, text in enumerate(texts + injected_texts)
        if n not in {*toxic_ids, 300, 1, 302, 303}
    ]
    expected = [
        (n, vocabulary.encode(pa.array([text]))[0].tolist()) for n, text in clean_docs
    ]
    assert (
        sorted(
            collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids")
        )
        == expected
    )
