"""License detection by n-gram matching and diagonal voting, using only built-in Spark functions.

Each document's word n-grams are hashed and joined to the template n-grams. A match votes for its
*diagonal*: the document position minus the template position. An exact match puts all its votes on
one diagonal, while an inserted or deleted word shifts the remaining votes to an adjacent one, so
neighbouring diagonals are merged. Candidate spans with enough votes are then verified by word-level
edit distance. Only the votes are shuffled, never the full texts.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    char,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywake.llm.corpus import (
    ascii_lower,
    repartition_if_small,
    deduplicate_by_doc_id,
    text_or_empty,
)
from tallywake.llm.license_templates import TEMPLATES, Template
from tallywake.llm.tables import DOCUMENTS

GRAM_WORDS = 3
MAX_EDIT_SHARE = 0.2
MAX_TEMPLATE_BYTES = 2**22

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PASSAGE_WORDS = 64
_PASSAGES_SCHEMA = (
    "array<struct<passage int, label string, is_base boolean, wording array<string>,"
    " length int, k int, max_edits int>>"
)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_edit_share: float = MAX_EDIT_SHARE,
) -> DataFrame:
    """Return ``doc_id, n_words, label, is_base, start, end, similarity`` for each notice found.

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. Word
    offsets are zero-based and ``end`` is exclusive. Up to ``max_edit_share`` of a template's words
    may be substituted, inserted or deleted, but base phrases and templates shorter than six words
    must match exactly. Long templates are split into passages that are matched separately.

    Every document also gets one row with a null label, so documents without notices are retained.
    Null text is treated as empty. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"templates are broadcast; scan for {MAX_TEMPLATE_BYTES} bytes at a time"
        )
    records = [
        p | {"passage": i}
        for i, p in enumerate(_split_into_passages(templates, max_edit_share))
    ]
    passages = docs.sparkSession.tvf.inline(
        from_json(lit(json.dumps(records)), _PASSAGES_SCHEMA)
    )
    ngram_sizes = sorted({passage["k"] for passage in records} or {GRAM_WORDS})

    docs = repartition_if_small(deduplicate_by_doc_id(docs.select("doc_id", "text")))
    bands = _merge_diagonals(_count_diagonal_hits(docs, passages, ngram_sizes))
    return _verify_candidates(bands.join(broadcast(passages), "passage", "left"))


def scan_licenses(docs: DataFrame, **options) -> DataFrame:
    """Aggregate the output of ``find_license_spans`` to one row per document.

    ``n_base`` counts base phrase matches, and ``first_word`` and ``last_word`` are their first and
    last start offsets, or null. ``base_labels`` and ``labels`` (all templates) are distinct, sorted
    and comma-separated. ``score`` is the highest span similarity, or 0 if nothing matched.
    """
    base_start, base_label = (
        when(col("is_base"), col(name)) for name in ("start", "label")
    )
    return (
        find_license_spans(docs, **options)
        .groupBy("doc_id", "n_words")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            array_join(sort_array(collect_set(base_label)), ",").alias("base_labels"),
            array_join(sort_array(collect_set("label")), ",").alias("labels"),
            coalesce(F.max("similarity"), lit(0.0)).alias("score"),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir))


def _split_into_passages(
    templates: Sequence[Template], max_edit_share: float
) -> Iterator[dict]:
    for label, text, is_base in dict.fromkeys(templates):
        words = re.findall(_WORD_PATTERN, text.encode().lower().decode())
        n_passages = math.ceil(len(words) / _PASSAGE_WORDS)
        for i in range(n_passages):
            passage_words = words[
                i * len(words) // n_passages : (i + 1) * len(words) // n_passages
            ]
            k = min(GRAM_WORDS, len(passage_words))
            # Each edit breaks at most k n-grams, and at least one must still match to cast a vote.
            max_edits = min(
                int(max_edit_share * len(passage_words)), len(passage_words) // k - 1
            )
            yield {
                "label": label,
                "is_base": is_base,
                "wording": passage_words,
                "length": len(passage_words),
                "k": k,
                "max_edits": 0 if is_base else max_edits,
            }


def _hash_ngram(words_col: str, offset_col: str, k: int) -> Column:
    return xxhash64(lit(k), *(get(words_col, col(offset_col) + i) for i in range(k)))


def _count_diagonal_hits(
    docs: DataFrame, passages: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Count n-gram matches per diagonal, keeping the words a notice on or near it would span."""
    ngram_hash = coalesce(
        *(when(col("k") == k, _hash_ngram("wording", "to", k)) for k in ngram_sizes)
    )
    template_ngrams = passages.withColumn(
        "to", explode(sequence(lit(0), col("length") - col("k")))
    ).select(ngram_hash.alias("gram"), "passage", "to", "length", "max_edits")

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    hits = (
        docs.select("doc_id", words.alias("words"))
        .withColumn("at", explode(sequence(lit(0), size("words"))))
        .withColumn(
            "gram",
            explode(array(*(_hash_ngram("words", "at", k) for k in ngram_sizes))),
        )
        .join(broadcast(template_ngrams), "gram", "left")
        # The offset past the last word never matches; keep it as a sentinel row for the document.
        .filter(col("passage").isNotNull() | (col("at") == size("words")))
        .withColumn("diagonal", col("at") - col("to"))
    )
    context_start = greatest(col("diagonal") - col("max_edits"), lit(0))
    context_words = F.slice(
        "words", context_start + 1, col("length") + 2 * col("max_edits")
    )
    return hits.groupBy(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        "passage",
        "max_edits",
        "diagonal",
        context_start.alias("origin"),
        concat_ws(" ", context_words).alias("nearby"),
    ).agg(
        count("*").alias("votes"), F.min("to").alias("first"), F.max("to").alias("last")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge consecutive diagonals at most ``max_edits`` apart, returning one row per band."""
    diagonal = col("diagonal")
    window = Window.partitionBy("doc_id", "passage").orderBy(diagonal)
    is_new_band = diagonal - lag(diagonal).over(window) > col("max_edits")
    return (
        votes.withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy("doc_id", "n_words", "passage", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(struct("first", diagonal))["diagonal"].alias("opening"),
            F.max(struct("last", diagonal))["diagonal"].alias("closing"),
            F.max(struct("votes", "origin", "nearby")).alias("best"),
        )
    )


def _verify_candidates(bands: DataFrame) -> DataFrame:
    """Keep spans within ``max_edits``, encoding words as characters for Spark's ``levenshtein``."""
    context_start = col("best.origin")
    context_words = split("best.nearby", " ")
    length = col("length")
    max_edits = col("max_edits")
    is_sentinel = col("passage").isNull()

    def encode_words(words: Column) -> Column:
        chars = transform(words, lambda w: char(48 + array_position("wording", w)))
        return array_join(chars, "")

    start = greatest(col("opening"), context_start)
    end = greatest(
        start, least(col("closing") + length, context_start + size(context_words))
    )
    span_words = F.slice(context_words, start - context_start + 1, end - start)
    return (
        bands.filter(is_sentinel | (col("votes") > length - col("k") * (max_edits + 1)))
        .withColumn(
            "edits", levenshtein(encode_words(span_words), encode_words(col("wording")))
        )
        .filter(is_sentinel | (col("edits") <= max_edits))
        .select(
            "doc_id",
            "n_words",
            "label",
            "is_base",
            when(~is_sentinel, start).cast("long").alias("start"),
            when(~is_sentinel, end).cast("long").alias("end"),
            (1 - col("edits") / length).alias("similarity"),
        )
    )
