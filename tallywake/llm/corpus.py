"""Shared helpers for operators that read a documents table."""

from __future__ import annotations

import math
import string
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_TASK_BYTES = 2**19
_SMALL_INPUT_BYTES_PER_CORE = 2**22


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For pure ASCII text, lower() gives the same result and is much faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output is keyed by it.

    Rows with a null id are dropped. Among duplicates, the row with the greatest text (then
    language, then source) is kept. If there are no duplicates, only the ids are shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return valid_docs
    sort_cols = [
        desc(name) for name in ("text", "lang", "source") if name in docs.columns
    ]
    rank_col = temp_column_name()
    ranked = valid_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(*sort_cols))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition inputs too small for Spark to split, since text processing is expensive."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = _MIN_TASK_BYTES < size_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
    return docs.repartition(n_cores) if is_small else docs


def estimate_partition_count(docs: DataFrame, target_bytes: int) -> int:
    """Return a partition count for about ``target_bytes`` of text each, raised if cores would idle."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_bytes / target_bytes),
        min(n_cores, total_bytes // _MIN_TASK_BYTES),
    )
