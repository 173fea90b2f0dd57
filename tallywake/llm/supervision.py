"""Training data sampling and score reporting for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tallywake.llm.corpus import repartition_if_small, text_or_empty

DECISION_THRESHOLD = 0.5


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents by id hash; return distinct ``(text, label)``.

    Null labels, labels other than 0 or 1, and labels for unknown documents are ignored. Conflicting
    labels resolve to 1, and a document with multiple rows uses its lexicographically largest text.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first so a single task does not have to merge a full top-k from every partition.
    fraction = (2 * max_docs + 100) / max(1, valid_labels.count())
    sampled = (
        valid_labels.filter(sample_key <= fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_docs)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return examples.select("text", "label").distinct()


def build_score_report(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` for every row."""
    scored = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
