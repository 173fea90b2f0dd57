"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

Typical word length and uppercase ratio vary by language and site, so each signal is checked against
outlier bounds derived from its own group's quartiles. The quartiles are estimated from sketches
that count values in logarithmic buckets. Merging sketches sums their counts, which is lossless and
order-independent, so results are deterministic. A group with too few documents falls back to the
merged sketches of its language, and then to those of the whole corpus.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    min_by,
    percentile,
    posexplode,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywake.llm.corpus import (
    WORD_PATTERN,
    repartition_if_small,
    deduplicate_by_doc_id,
    text_or_empty,
)
from tallywake.llm.groups import group_key, join_groups
from tallywake.llm.tables import DOCUMENTS
from tallywake.sources.files import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCS = 50

# Width ratio between consecutive buckets; keeps the relative error of quantiles within 1%.
_BUCKET_GROWTH = 1.02
_SCOPES = ["group", "language", "corpus"]
_QUANTILE_STEPS, _TAIL_QUANTILE = 1000, 0.99


class QualitySignal(NamedTuple):
    """A quality signal defined as the ratio of two text metrics.

    ``least_spread`` is a floor on the spread, because clean texts vary more than the quartiles
    suggest. A rare signal is 0 in most texts, so its IQR is 0 and its spread is estimated from the
    upper tail.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    can_be_too_low: bool = False
    is_rare: bool = False

    @property
    def value(self) -> str:
        return f"{self.part} / {self.whole}"


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, can_be_too_low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.05, is_rare=True),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.17, is_rare=True),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the quality rule metrics for each row of ``docs(doc_id, lang, source, text)``.

    Words are delimited by ASCII whitespace; a null text has none. ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the non-blank lines,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the
    words covered by any repeated 5-gram. ``base_failed`` flags texts that fail regardless of
    group: fewer than ten words, or more than 20% of words repeated.
    """
    words = col("words")
    lines = col("lines")
    starts = col("starts")
    tokenized = (
        docs.select("doc_id", "lang", "source", text_or_empty().alias("text"))
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", _sorted_windows_if_any_repeats(words))
        .withColumn("starts", _find_repeat_starts(col("windows")))
    )
    coverage = transform(
        starts, lambda start, i: least(lit(WINDOW_WORDS), get(starts, i + 1) - start)
    )
    metric_exprs = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": coalesce(
            aggregate(coverage, lit(0), lambda acc, x: acc + x), lit(0)
        ),
        "n_lines": size(lines),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    metrics = tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per group and signal as ``lang, source, signal, bucket, n_docs``.

    Buckets are identified by their midpoint; texts that fail the base rules go in a null bucket.
    A signal is a ratio of counts below 2**31, so a sketch has at most 2,200 buckets. Sketch tables
    can be merged with a union, so earlier batches do not need to be reprocessed.
    """

    def to_bucket(signal: QualitySignal) -> Column:
        exponent = rint(log(_BUCKET_GROWTH, F.expr(signal.value)))
        return when(
            ~col("base_failed"), coalesce(F.pow(_BUCKET_GROWTH, exponent), lit(0.0))
        )

    entries = (
        struct(lit(s.name).alias("signal"), to_bucket(s).alias("bucket"))
        for s in SIGNALS
    )
    bucketed = metrics.select("lang", "source", inline(array(*entries)))
    return bucketed.groupBy(bucketed.columns).agg(count("*").alias("n_docs"))


def compute_adaptive_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Compute each group's outlier bounds from the output of ``build_signal_sketches``.

    Returns ``lang, source, n_docs, scope`` and a ``(low, high)`` struct per signal. The bounds lie
    ``iqr_multiplier`` interquartile ranges (IQRs) outside the quartiles of the texts that pass the
    base rules, using the narrowest ``scope`` (group, language or corpus) with at least
    ``min_group_docs`` such texts. An IQR below the signal's ``least_spread`` is widened to that
    value or, for a rare signal, only as far as the 99th percentile excluding extreme outliers.
    """
    sketches = materialize(sketches, "rule-sketches")
    # Every signal's sketch covers all documents, so count only the first signal.
    doc_count = when(col("signal") == SIGNALS[0].name, col("n_docs"))
    n_usable = F.sum(when(col("bucket").isNotNull(), doc_count)).alias("n_usable")
    scope_bounds = (
        _explode_scopes(sketches)
        .groupBy("scope_key", "level")
        .agg(
            F.sum(doc_count).alias("scope_docs"),
            n_usable,
            *(_outlier_bounds(s, iqr_multiplier) for s in SIGNALS),
        )
        .filter(
            (col("n_usable") >= min_group_docs) | (col("level") == len(_SCOPES) - 1)
        )
        .drop("level")
    )
    groups = _explode_scopes(
        sketches.groupBy("lang", "source").agg(F.sum(doc_count).alias("n_docs"))
    )
    candidates = join_groups(
        groups, materialize(scope_bounds, "rule-fences"), "scope_key", "scope_docs"
    )
    scope = get(lit(_SCOPES), "level").alias("scope")
    narrowest = min_by(struct(scope, *(s.name for s in SIGNALS)), "level").alias(
        "narrowest"
    )
    thresholds = candidates.groupBy("lang", "source", "n_docs").agg(narrowest)
    return thresholds.select("lang", "source", "n_docs", "narrowest.*")


def apply_quality_rules(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return each row's metrics, its outlier signals and a ``kept`` flag.

    A text is kept unless it fails the base rules or a signal is strictly outside its bounds; a few
    symbols or duplicate lines are always tolerated. Null and empty texts fail the base rules. A
    null language or source forms its own group. Duplicate rows and rows with a null id are all
    counted and evaluated; other columns are ignored. The result is independent of row order and
    partitioning.
    """
    metrics = materialize(
        compute_text_metrics(repartition_if_small(docs)), "rule-measures"
    )
    join_key = group_key("lang", "source").alias("group")
    thresholds = compute_adaptive_thresholds(
        build_signal_sketches(metrics), iqr_multiplier, min_group_docs
    )
    thresholds = thresholds.select(join_key, "*").drop("lang", "source")
    thresholds = materialize(thresholds, "rule-thresholds")
    with_thresholds = join_groups(
        metrics.select(join_key, "*"), thresholds, "group", "n_docs"
    )

    outlier_flags = {signal.name: _is_outlier(signal) for signal in SIGNALS}
    return with_thresholds.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~reduce(operator.or_, outlier_flags.values(), col("base_failed"))).alias(
            "kept"
        ),
        concat_ws(
            ",", *(when(flag, name) for name, flag in outlier_flags.items())
        ).alias("outliers"),
    )


def filter_by_quality_rules(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate by id and return documents that pass ``apply_quality_rules``, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    failed = apply_quality_rules(docs, **options).filter(~col("kept"))
    return docs.join(failed.select("doc_id"), "doc_id", "anti")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules."""
    return apply_quality_rules(DOCUMENTS.read(spark, data_dir))


def _sorted_windows_if_any_repeats(words: Column) -> Column:
    """Return sorted ``(text, start)`` word windows, or null if all window hashes are distinct."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(
        starts, lambda pos: xxhash64(F.slice(words, pos + 1, WINDOW_WORDS))
    )
    windows = transform(
        starts,
        lambda pos: struct(
            concat_ws(" ", F.slice(words, pos + 1, WINDOW_WORDS)).alias("text"),
            pos.alias("start"),
        ),
    )
    may_repeat = size(array_distinct(hashes)) <= size(words) - WINDOW_WORDS
    return when(size(words) > WINDOW_WORDS, when(may_repeat, sort_array(windows)))


def _find_repeat_starts(windows: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        return window["text"].isin(
            get(windows, i - 1)["text"], get(windows, i + 1)["text"]
        )

    return sort_array(F.filter(windows, has_duplicate)["start"])


def _explode_scopes(groups: DataFrame) -> DataFrame:
    """Explode each row into one row per scope (group, language, corpus), indexed by ``level``."""
    keys = array(
        group_key("lang", "source"), group_key("lang"), group_key(lit("corpus"))
    )
    scoped = groups.select("*", posexplode(keys).alias("level", "scope_key"))
    return scoped.withColumn("scope_key", group_key("level", "scope_key"))


def _outlier_bounds(signal: QualitySignal, iqr_multiplier: float) -> Column:
    signal_bucket = when(col("signal") == signal.name, col("bucket"))
    levels = ", ".join(
        f"{step / _QUANTILE_STEPS}D" for step in range(_QUANTILE_STEPS + 1)
    )
    quantiles = percentile(signal_bucket, F.expr(f"array({levels})"), col("n_docs"))
    q1 = quantiles[_QUANTILE_STEPS // 4]
    q3 = quantiles[3 * _QUANTILE_STEPS // 4]
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    if signal.is_rare:
        # Exclude extreme outliers first: they can make up 10% of a group and dominate the tail.
        n_inliers = size(F.filter(quantiles, lambda value: value <= q3 + margin))
        tail = get(quantiles, (_TAIL_QUANTILE * (n_inliers - 1)).cast("int"))
        margin = least(margin, iqr_multiplier * (greatest(q3, tail) - q1))
    low = q1 - margin if signal.can_be_too_low else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)


def _is_outlier(signal: QualitySignal) -> Column:
    bounds = col(signal.name)
    is_inlier = F.expr(signal.value).between(bounds["low"], bounds["high"])
    if signal.is_rare:
        # The upper bound may be 0, so tolerate counts within the noise level for this text length.
        noise = sqrt(signal.least_spread * col(signal.whole))
        is_inlier |= col(signal.part) <= greatest(noise, lit(1))
    return when(col("base_failed"), False).otherwise(~is_inlier)
