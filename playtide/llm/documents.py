"""Document DataFrame helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.runtime import materialize, repartition_if_small


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, sanitized `text` and any extra columns, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_cols
        )
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the lexicographically greatest text for each id.

    Only the ids are shuffled to detect duplicates. Input with no null or duplicate ids is returned unchanged.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = materialize(duplicate_ids)
    duplicates = _join_on_doc_id(valid_docs, duplicate_ids, "left_semi").select(
        "doc_id", F.struct("*").alias("row"), "text"
    )
    sort_key = F.struct(sanitize_text(), F.to_json("row"))
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )
    return _join_on_doc_id(valid_docs, duplicate_ids, "left_anti").union(deduplicated)


def join_doc_metadata(
    docs: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to narrow metadata on `doc_id`, using a shuffle hash join as the metadata grows with the corpus."""
    return docs.join(metadata.hint("shuffle_hash"), "doc_id", how)


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against `rejected` on `doc_id`, preserving all columns. A hash join avoids sorting the texts."""
    return _join_on_doc_id(
        docs, materialize(rejected.select("doc_id")).hint("shuffle_hash"), "left_anti"
    )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labels by hash and return the `doc_id`, `text` and `label` of matching documents.

    Labels (`doc_id`, `label`) other than 0 and 1 are ignored. Conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
