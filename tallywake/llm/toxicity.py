"""Toxicity scoring by fuzzy matching against a lexicon learned from labels.

Spark counts the words and stems in the training examples. Those that occur mostly in toxic examples
are candidates, and the candidates that best cover these examples are added to a seed lexicon of
common insults. For each term and edit distance, the model estimates the probability that a single
occurrence makes a text toxic, so a term that resembles harmless words only counts on an exact
match. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    expr,
    length,
    lit,
    split,
    substr,
    when,
    xxhash64,
)

from tallywake.llm.arrays import chunk_texts
from tallywake.llm.lexicon import MAX_EDITS, STEM_MARKER, LexiconAutomaton
from tallywake.llm.supervision import (
    DECISION_THRESHOLD,
    in_fold,
    sample_labelled_examples,
    build_score_report,
)
from tallywake.llm.tables import DOCUMENTS, LABELS
from tallywake.llm.toxic_context import TextContext
from tallywake.operators.ranking import top_per_group
from tallywake.sources.files import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000

# Common English insults, included in the lexicon even without labels.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
)

_MIN_TOXIC_USES, _MIN_EXAMPLES = 3, 2
_MIN_TOXIC_TO_CLEAN_RATIO = 4
_STEM_LENGTHS = range(4, 10)
_LEAST_GAIN, _EVEN_GAIN = 1.5, 5.0
_SEED_CHANCE = 0.9
_PRIOR_USES = 4.0
_ITERATIONS = 20
_N_EDIT_LEVELS = MAX_EDITS + 1


class ToxicityModel(NamedTuple):
    """Lexicon terms, each with a row of toxicity probabilities at edit distances 0, 1 and 2."""

    terms: list[str]
    chances: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on ``labels(doc_id, toxic)`` and the full texts of ``docs(doc_id, text)``.

    ``max_examples`` caps the sample size and ``max_terms`` the number of learned terms, which
    bounds the data collected to the driver and sent to executors. Null labels are ignored and texts
    are deduplicated. Without labels, the lexicon is just ``seed_terms``: lowercase words, or stems
    ending in ``*``.
    """
    examples = _deduplicate_by_minhash(
        sample_labelled_examples(docs, labels, "toxic", max_examples)
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    examples = materialize(examples.repartition(parallelism), "toxic-examples")
    candidates = _find_candidate_terms(examples, max_terms)
    priors = _select_terms(
        candidates,
        _count_term_occurrences(examples.filter("label = 1"), list(candidates)),
    )
    priors |= dict.fromkeys(seed_terms, _SEED_CHANCE)
    return ToxicityModel(
        list(priors),
        _fit_term_probabilities(
            priors, _count_term_occurrences(examples, list(priors))
        ),
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the toxicity probability (0 to 1) of the highest-scoring passage in ``text``.

    See ``TextContext.scores`` for how quotations are distinguished from abuse. Null and empty texts
    score 0. Only the ``text`` column is read, so duplicate rows and rows with nulls in other
    columns are scored normally.
    """
    terms, probs = model.terms, model.chances.tolist()

    def combine_probs(matches: tuple) -> float:
        clean_probs = (
            1 - probs[term_id][edits]
            for term_id, edits in _select_best_matches(matches)
        )
        return min(0.999, 1 - math.prod(clean_probs))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = LexiconAutomaton(terms)
        for texts in batches:
            scores = []
            for context in map(TextContext, chunk_texts(texts)):
                matches = map(lexicon.matches, context.vocabulary)
                scores.append(
                    context.scores(
                        np.array([combine_probs(m) if m else 0.0 for m in matches])
                    )
                )
            yield pa.array(np.concatenate(scores))

    return score("text")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below ``DECISION_THRESHOLD``, preserving all columns."""
    return docs.filter(toxicity_score(model) < DECISION_THRESHOLD)


def fit_toxicity_model_from_dir(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the documents in ``data_dir``, excluding held-out labels."""
    labels = LABELS.read(spark, data_dir).filter(~_is_held_out())
    return fit_toxicity_model(DOCUMENTS.read(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained on 80% of the labels."""
    score = toxicity_score(fit_toxicity_model_from_dir(spark, data_dir))
    return build_score_report(DOCUMENTS.read(spark, data_dir), score, _is_held_out())


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates in two MinHash passes, so their words do not all look predictive."""
    hash_sql = "transform(words, (word, i) -> xxhash64('{}', slice(words, i + 1, 3)))"
    minhashes = {
        name: array_min(expr(hash_sql.format(name))) for name in ("first", "second")
    }
    hashed = (
        examples.withColumn("words", split("text", " "))
        .withColumns(minhashes)
        .drop("words")
    )
    for name in minhashes:
        hashed = top_per_group(hashed, ["label", name], [xxhash64("text")], 1, "rank")
    return hashed.select("text", "label")


def _select_best_matches(matches: tuple) -> list[tuple[int, int]]:
    """Return a word's exact matches, falling back to the single closest match by edit distance."""
    return [match for match in matches if match[1] == 0] or [
        min(matches, key=lambda m: m[1])
    ]


def _iter_text_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TextContext, pa.RecordBatch]]:
    for batch in batches:
        for texts in chunk_texts(batch["text"]):
            yield TextContext(texts), batch[: len(texts)]
            batch = batch[len(texts) :]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in toxic and clean examples, per chunk."""
    for context, examples in _iter_text_contexts(batches):
        codes = context.words.codes
        vocab_size = len(context.vocabulary)
        pairs = np.sort(context.rows_of(np.arange(len(codes))) << 32 | codes)
        rows, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)
        is_toxic = examples["label"].to_numpy()[rows] == 1
        yield pa.record_batch(
            {
                "word": pa.array(context.vocabulary, pa.string()),
                "toxic": np.bincount(codes[is_toxic], minlength=vocab_size),
                "clean": np.bincount(codes[~is_toxic], minlength=vocab_size),
            }
        )


def _find_candidate_terms(examples: DataFrame, max_terms: int) -> dict[str, int]:
    """Map words and stems that occur mostly in toxic examples to their counts in clean examples.

    A stem qualifies only if several words from toxic examples diverge immediately after it.
    """
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    word_counts = examples.mapInArrow(
        _count_words, "word string, toxic bigint, clean bigint"
    )
    word, n_toxic = col("word"), col("toxic")
    stems = (
        when(length(word) >= n, concat(word.substr(1, n), lit(STEM_MARKER)))
        for n in _STEM_LENGTHS
    )
    next_char = when(n_toxic > 0, substr(word, length("term"), lit(1)))
    terms = (
        word_counts.groupBy("word")
        .agg(*sums)
        .withColumn("term", explode(array(word, *stems)))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(
            *sums,
            (F.min(F.ascii(next_char)) != F.max(F.ascii(next_char))).alias("branches"),
        )
        .filter(col("branches") | ~col("term").endswith(STEM_MARKER))
        .filter(
            (n_toxic >= _MIN_TOXIC_USES)
            & (n_toxic >= _MIN_TOXIC_TO_CLEAN_RATIO * col("clean"))
        )
    )
    return dict(
        terms.orderBy(desc("toxic"), "term").limit(max_terms)["term", "clean"].collect()
    )


def _count_term_occurrences(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Count occurrences per example and ``spelling``, an encoded (term, edit distance) pair."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = LexiconAutomaton(terms)
        for context, chunk in _iter_text_contexts(batches):
            matches, codes = (
                list(map(lexicon.matches, context.vocabulary)),
                context.words.codes,
            )
            hits = np.flatnonzero(np.array(list(map(bool, matches)), bool)[codes])
            occurrences = Counter(
                (row, term_id * _N_EDIT_LEVELS + edits)
                for row, code in zip(
                    context.rows_of(hits).tolist(), codes[hits].tolist()
                )
                for term_id, edits in _select_best_matches(matches[code])
            )
            rows, spelling_ids = np.array(list(occurrences), np.int64).reshape(-1, 2).T
            columns = {name: chunk[name].take(rows) for name in ("example", "label")}
            counts = pa.array(occurrences.values(), pa.int64())
            yield pa.record_batch(columns | {"spelling": spelling_ids, "uses": counts})

    with_ids = examples.withColumn("example", xxhash64("text", "label"))
    occurrences = with_ids.mapInArrow(
        count_matches, "example bigint, label int, spelling bigint, uses bigint"
    )
    return occurrences.toArrow().sort_by(
        [("example", "ascending"), ("spelling", "ascending")]
    )


def _select_terms(
    clean_counts: dict[str, int], toxic_counts: pa.Table
) -> dict[str, float]:
    """Select terms by greedy set cover of the toxic examples and return their prior probabilities.

    An example's marginal gain shrinks with each occurrence of an already selected term, so rare
    words that merely co-occur with insults are mostly skipped.
    """
    terms = list(clean_counts)
    cost = np.array(list(clean_counts.values())) / 2
    exact = toxic_counts.filter(
        toxic_counts["spelling"].to_numpy() % _N_EDIT_LEVELS == 0
    )
    example_ids = np.unique(exact["example"].to_numpy(), return_inverse=True)[1]
    term_ids = exact["spelling"].to_numpy() // _N_EDIT_LEVELS
    counts = exact["uses"].to_numpy()
    cost[np.bincount(term_ids, minlength=len(terms)) < _MIN_EXAMPLES] = np.inf
    coverage, priors = np.ones(len(example_ids)), {}
    while len(exact):
        gains = (
            np.bincount(
                term_ids, np.log2(1 + counts / coverage[example_ids]), len(terms)
            )
            - cost
        )
        if gains[best := gains.argmax()] < _LEAST_GAIN:
            break
        priors[terms[best]] = gains[best] / (gains[best] + _EVEN_GAIN)
        coverage[example_ids[term_ids == best]] += counts[term_ids == best]
        cost[[fnmatchcase(term, terms[best]) for term in terms]] = np.inf
    return priors


def _fit_term_probabilities(
    priors: dict[str, float], occurrences: pa.Table
) -> np.ndarray:
    """Fit a noisy-OR model by expectation-maximization: any occurrence can make a text toxic.

    Each probability is smoothed toward its prior, which decays with edit distance, and does so
    faster for short terms.
    """
    example_ids, labels, spelling_ids, counts = (
        column.to_numpy() for column in occurrences.columns
    )
    example_ids = np.unique(example_ids, return_inverse=True)[1]
    edit_decay = np.array(
        [max(0, 1 - 2.5 / len(term.removesuffix(STEM_MARKER))) for term in priors]
    )
    prior = np.array(list(priors.values()))[:, None] * edit_decay[:, None] ** np.arange(
        _N_EDIT_LEVELS
    )

    def sum_by_spelling(values: np.ndarray) -> np.ndarray:
        return np.bincount(spelling_ids, values, prior.size).reshape(prior.shape)

    probs = prior
    for _ in range(_ITERATIONS):
        match_probs = probs.ravel()[spelling_ids]
        example_probs = 1 - 0.99 * np.exp(
            np.bincount(example_ids, counts * np.log1p(-match_probs))
        )
        expected_counts = sum_by_spelling(
            labels * counts * match_probs / example_probs[example_ids]
        )
        probs = (expected_counts + _PRIOR_USES * prior) / (
            sum_by_spelling(counts) + _PRIOR_USES
        )
    return probs
