"""Convert raw documents to training token IDs, filtering out toxic, duplicate and benchmark-contaminated text.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm.byte_bpe import encode_texts
from playtide.llm.decontamination import drop_contaminated
from playtide.llm.exact_dedup import drop_exact_duplicates
from playtide.llm.near_dedup import drop_near_duplicates
from playtide.llm.plans import multilingual_vocabulary, read_table, toxicity_model
from playtide.llm.toxicity import drop_toxic
from playtide.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on `labels`. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the highest ID.

    Null text is treated as empty. Duplicate rows and rows with a null ID are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Texts with no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens` and the decoded text's SHA-256 for each row. Null text is treated as empty."""
    return encode_texts(docs, multilingual_vocabulary(), decoded=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
