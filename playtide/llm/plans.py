"""Predefined corpus pipelines over a directory of `documents`, `labels` and `benchmark` tables.

Each pipeline takes a Spark session and that directory. Vocabularies are loaded from the directory in the
TOKENIZER_DIR environment variable by default. `sql/` contains DuckDB reference queries for testing some results.
"""

import os
from hashlib import sha256
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm.byte_bpe import ByteBpe, encode_texts
from playtide.llm.decontamination import find_contamination
from playtide.llm.documents import deduplicate_by_doc_id, select_texts
from playtide.llm.exact_dedup import find_exact_duplicates
from playtide.llm.language_model import score_with_language_model
from playtide.llm.line_dedup import remove_repeated_chunks
from playtide.llm.near_dedup import find_near_duplicates
from playtide.llm.pseudonyms import pseudonymize
from playtide.llm.quality import score_quality, train_quality_model
from playtide.llm.tasks import Columns, map_slices
from playtide.llm.token_shards import TokenShards
from playtide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from playtide.llm.words import text_bytes
from playtide.runtime import create_work_folder

ENGLISH_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 0

# Anyone can reverse pseudonyms generated with the public trial key, so set your own key for real data.
PSEUDONYM_KEY_SETTING = "spark.playtide.pseudonyms.secret"
TRIAL_KEY = "public trial key"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read the named reference query. It expects views with the same names as the input tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.from_rank_file(_vocabulary_file(tokenizer_dir, MULTILINGUAL_RANKS))


def _vocabulary_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and count its bad lines. A third of the labels are held out for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_quality_model(
        docs, _read_training_labels(spark, sf_dir, "quality", held_out)
    )
    num_bad_lines = F.size(F.filter("line_scores", lambda score: score < 0.5)).alias(
        "n_bad_lines"
    )
    return _select_predictions(score_quality(docs, model), held_out, num_bad_lines)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the data in `sf_dir`. A fifth of the labels are held out for evaluation."""
    return train_toxicity_model(
        read_table(spark, sf_dir, "documents"),
        _read_training_labels(spark, sf_dir, "toxic", _in_fold(0, 5)),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with `toxicity_model`."""
    scores = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return _select_predictions(scores, _in_fold(0, 5))


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the key in `spark.playtide.pseudonyms.secret`."""
    return pseudonymize(
        read_table(spark, sf_dir, "documents"),
        spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY),
    )


def documents_without_repeated_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that already appear earlier in the corpus from each text."""
    return remove_repeated_chunks(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_shard_contents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards, then read back each document's offset, length and checksum."""
    vocabulary = ByteBpe.from_tokenizer_file(
        _vocabulary_file(tokenizer_dir, ENGLISH_TOKENIZER)
    )
    shards = TokenShards(create_work_folder(spark, "tokens"))
    shards.write(read_table(spark, sf_dir, "documents"), vocabulary, END_OF_DOCUMENT)
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical id (`keep_id`) and text digest, both ignoring ASCII case."""

    def hash_texts(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], [
            sha256(text.lower()).hexdigest() for text in text_bytes(batch["text"])
        ]

    docs = read_table(spark, sf_dir, "documents")
    digests = map_slices(
        select_texts(deduplicate_by_doc_id(docs)),
        hash_texts,
        "doc_id bigint, text_sha256 string",
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's trigram log-probability. A seventh of the documents are held out from training."""
    held_out = _in_fold(2, 7)
    scores = score_with_language_model(
        read_table(spark, sf_dir, "documents"), trains=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and decoded bytes.

    Also returns the token count and the number of characters covered by the token offsets.
    """
    docs = read_table(spark, sf_dir, "documents")
    return encode_texts(
        docs, multilingual_vocabulary(tokenizer_dir), offsets=True, decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_chars"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))
